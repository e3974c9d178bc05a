"""Properties that must hold whatever the data: order and partitioning do not matter, no look-ahead."""

from pyspark.sql import functions as F

from tickforge.operators import book as BK
from tickforge.operators import indicators as I
from tickforge.plans import features as feat
from tickforge.plans import strategies as S
from tickforge.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_replay_ignores_input_order_and_partitioning(spark, small):
    d = read_table(spark, small, "book_deltas")
    shuffled = d.repartition(13).orderBy(F.rand(3))
    assert rows(BK.bbo_series(d)) == rows(BK.bbo_series(shuffled))


def test_imbalances_stay_in_unit_interval(spark, medium):
    m = feat.book_raw_to_intermediate(read_table(spark, medium, "book_snapshots"))
    bad = m.where((F.col("bbo_imbalance") < 0) | (F.col("bbo_imbalance") > 1)
                  | (F.col("book_imbalance") < 0) | (F.col("book_imbalance") > 1)).count()
    assert bad == 0


def test_indicators_do_not_read_later_bars(spark, small):
    bars = S._bars(spark, small)
    cut = bars.select(F.expr("percentile_approx(unix_micros(time), 0.5)").alias("c")).first().c
    early = bars.where(F.unix_micros("time") <= cut)
    for make, outs in ((lambda k: I.Ema(21), I.Ema.outputs), (lambda k: I.ParabolicSar(), I.ParabolicSar.outputs),
                       (lambda k: I.Supertrend(7, 3.0), I.Supertrend.outputs), (lambda k: I.Mama(), I.Mama.outputs)):
        full = I.run_indicator(bars, make, outs).where(F.unix_micros("time") <= cut)
        part = I.run_indicator(early, make, outs)
        assert rows(full) == rows(part)
