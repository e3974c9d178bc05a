import datetime as dt

from pyspark.sql import functions as F

from tickforge.operators import indicators as I
from tickforge.plans import accounts as A
from tickforge.plans import strategies as S


def bars(spark, closes, opens=None):
    t0 = dt.datetime(2025, 2, 3)
    opens = opens or closes
    rows = [("f", t0 + dt.timedelta(minutes=i), float(o), float(max(o, c)) + 1, float(min(o, c)) - 1, float(c), 1.0)
            for i, (o, c) in enumerate(zip(opens, closes))]
    return spark.createDataFrame(rows, "feed string, time timestamp, open double, high double, low double, close double, volume double")


def test_ema_seeded_with_mean(spark):
    got = [r.ema for r in I.ema(bars(spark, [1, 2, 3, 6]), 3).orderBy("time").collect()]
    assert got == [None, None, 2.0, 4.0]


def test_crossover_carries_ties(spark):
    b = bars(spark, [0, 0, 0, 0, 0])
    diffs = [-1, 0, 1, 1, -1]
    x = b.withColumn("a", F.lit(0.0)).withColumn("i", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("time")))
    x = x.withColumn("b", F.element_at(F.array(*[F.lit(float(-d)) for d in diffs]), F.col("i")))
    got = [r.cross for r in I.crossover(x, "a", "b").orderBy("time").collect()]
    assert got == [0, 0, 1, 0, -1]


def test_atr_matches_wilder_recurrence():
    a = I.Atr(3)
    out = [a.update(0, h, l, c) for h, l, c in [(10, 8, 9), (11, 9, 10), (12, 9, 11), (13, 12, 12.5)]]
    assert [o[0] for o in out] == [2, 2, 3, 2]
    assert out[1][1] is None and abs(out[2][1] - 7 / 3) < 1e-12 and abs(out[3][1] - (7 / 3 + (2 - 7 / 3) / 3)) < 1e-12


def test_heikin_ashi_single_pass():
    h = I.HeikinAshi(1)
    first = h.update(10, 12, 9, 11)
    assert first == (10.5, 12, 9, 10.5)
    second = h.update(11, 13, 10, 12)
    assert second[0] == (10.5 + 10.5) / 2 and second[3] == 11.5


def test_sar_starts_in_direction_of_first_change():
    s = I.ParabolicSar()
    assert s.update(0, 10, 8, 9) == (None, None)
    sar, long = s.update(0, 11, 9, 10)
    assert sar == 8 and long is True


def test_positions_change_at_next_bar(spark):
    b = bars(spark, [1, 2, 1, 2], opens=[2, 1, 2, 1])
    rows = S.candle_positions(b).orderBy("time").collect()
    assert [r.signal for r in rows] == [0, 1, -1, 1]
    assert [r.position for r in rows] == [0, 0, 1, -1]


def test_running_position_restarts_after_flat(spark):
    rows = [(1, "2025-02-03T00:00:01+00:00", "", "X", 1, 1, 100.0, 2.0, "buy", 0.0, 0.0, "maker"),
            (2, "2025-02-03T00:00:02+00:00", "", "X", 1, 2, 110.0, 1.0, "sell", 0.0, 0.0, "maker"),
            (3, "2025-02-03T00:00:03+00:00", "", "X", 1, 3, 120.0, 1.0, "sell", 0.0, 0.0, "maker"),
            (4, "2025-02-03T00:00:04+00:00", "", "X", 1, 4, 50.0, 1.0, "buy", 0.0, 0.0, "maker"),
            (4, "2025-02-03T00:00:04+00:00", "", "X", 1, 4, 50.0, 1.0, "buy", 0.0, 0.0, "maker")]
    from tickforge.sources.tables import SCHEMAS
    f = spark.createDataFrame(rows, SCHEMAS["fills"])
    got = [(float(r.net_size), r.avg_price) for r in A.running_position(f).orderBy("fill_id").collect()]
    assert got == [(2.0, 100.0), (1.0, 90.0), (0.0, 0.0), (1.0, 50.0)]


def test_market_making_targets_case(spark):
    stats = spark.createDataFrame([("X", 200.0, 100.0)], "market string, month_deep_snapshots double, month_bbo_snapshots double")
    r = A.market_making_targets(stats, dt.datetime(2025, 4, 10, 12, 0)).first()
    assert (r.ui_deep, r.ui_bbo, r.day_deep, r.day_bbo) == (26, 6, 27, 7)


def test_orderflow_decay(spark):
    from tickforge.plans import signals as SG
    rows = [(dt.datetime(2025, 2, 3, 0, 0), "ftx", "X", 1, 100.0, 2.0, "buy", False, 1),
            (dt.datetime(2025, 2, 3, 0, 1), "ftx", "X", 2, 100.0, 1.0, "sell", False, 2)]
    from tickforge.sources.tables import SCHEMAS
    t = spark.createDataFrame(rows, SCHEMAS["trades"])
    got = [r.flow_10 for r in SG.orderflow(t).orderBy("seq").collect()]
    assert abs(got[0] - 200.0) < 1e-9 and abs(got[1] - (200 / 2.718281828459045 - 100)) < 1e-9


def test_trade_log_reconciles_with_equity_curve(spark, medium):
    pos = S.psar_positions(S._bars(spark, medium))
    eq = S.equity_curve(pos).orderBy("time").toPandas()
    trades = S.trade_log(pos).toPandas()
    bars = pos.orderBy("time").toPandas()
    for feed, e in eq.groupby("feed"):
        b = bars[bars.feed == feed].reset_index(drop=True)
        last_pos = int(b.position.iloc[-1])
        open_pnl = 0.0
        if last_pos != 0:
            changes = b.index[b.position != b.position.shift(fill_value=0)]
            entry = float(b.open.iloc[changes[-1]])
            open_pnl = last_pos * (float(b.close.iloc[-1]) - entry) - S.COMMISSION * entry
        closed = trades[trades.feed == feed].net.sum()
        assert abs((e.value.iloc[-1] - S.START_CASH) - (closed + open_pnl)) < 1e-6 * S.START_CASH
