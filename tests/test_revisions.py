"""Stream results with late and repeated rows, over restarts, against the batch jobs."""

import os

from pyspark.sql import functions as F

from tickforge.plans import accounts as A
from tickforge.plans import strategies as ST
from tickforge.session import scratch_path
from tickforge.sources.tables import SCHEMAS, read_table
from tickforge.streaming import streams as S


def replayed(spark, root, table, order, start, keys):
    """The current result after three runs with one checkpoint, newest rows first, each run repeating some rows."""
    events = read_table(spark, root, table)
    folder, store, checkpoint = (scratch_path(spark, x) for x in ("late-events", "late-store", "late-checkpoint"))
    low, high = events.agg(F.min(order), F.max(order)).first()
    third = F.floor((F.col(order) - low) * 3 / (high - low + 1))
    for part in (2, 0, 1):
        events.where((third == part) | (F.col(order) % 10 == 0)).coalesce(1).write.mode("append").parquet(folder)
        start(spark.readStream.schema(SCHEMAS[table]).parquet(folder), store, checkpoint).awaitTermination()
    return S.current_rows(spark, store, keys)


def same(got, expected):
    # Sums of doubles may differ in their last digits, so they are compared rounded.
    plain = lambda df: sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                               for r in df.select(*expected.columns).collect()), key=str)
    assert plain(got) == plain(expected)


def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_positions(spark):
    same(replayed(spark, small(), "fills", "fill_id", S.positions_stream, ["subaccount", "market"]), A.positions_job(spark, small()))


def test_open_orders(spark):
    same(replayed(spark, small(), "order_updates", "update_id", S.stream_open_orders, ["subaccount"]), A.open_orders_job(spark, small()))


def test_closed_bars(spark):
    closed = ST.anchored_trade_bars_job(spark, small()).where("is_closed").drop("is_closed")
    same(replayed(spark, small(), "trades", "seq", S.stream_bars, S.INSTRUMENT), closed)
