"""Values at the edges of decimal types and of account polls; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickforge.operators.bars import period_ticker
from tickforge.plans.accounts import merge_positions, nine_significant, running_position

T0 = dt.datetime(2025, 2, 3, 12)


def test_an_empty_poll_deletes_stored_positions(spark):
    stored = spark.createDataFrame([("a", "X", 1.0, "buy", 2.0, T0), ("b", "Y", 1.0, "buy", 2.0, T0)],
                                   "subaccount string, market string, size double, side string, avg_price double, poll_time timestamp")
    polls = spark.createDataFrame([("a", T0, [])], "subaccount string, poll_time timestamp, "
                                  "result array<struct<future: string, netSize: double, side: string, entryPrice: double>>")
    assert [r["market"] for r in merge_positions(stored, polls).collect()] == ["Y"]


def test_nine_digits_of_large_and_small_sizes(spark):
    texts = ["12345678915", "123456789.15", "0.00123456", "-98765432198.5", "0"]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(nine_significant(F.col("v").cast("decimal(38,18)")).alias("v"))
    assert [r["v"] for r in rows.collect()] == [Decimal(x) for x in ("12345678900", "123456789", "0.00123456", "-98765432200", "0")]


def test_ticker_of_very_large_sizes(spark):
    trades = spark.createDataFrame([("ftx", "A", T0, 1, 2.0, 3e10), ("ftx", "A", T0, 2, 2.5, 1.01)],
                                   "exchange string, symbol string, time timestamp, seq long, price double, size double")
    r = period_ticker(trades, [86400]).first()
    assert (r["base_volume"], r["quote_volume"]) == (30000000001.01, 60000000002.52)


def test_notional_starts_anew_after_a_flat(spark):
    """Three very large round trips leave nothing behind in the notional of a small fill."""
    # Fills made up for the test.
    trips = [("buy", 123456789.123, 98765.4321), ("sell", 98765.43, 98765.4321)] * 3 + [("buy", 0.01, 0.5), ("buy", 0.02, 0.25)]
    rows = [(i, f"2025-02-03T{i:02d}:30:00+00:00", "a", "X", p, s, side) for i, (side, p, s) in enumerate(trips)]
    fills = spark.createDataFrame(rows, "fill_id long, time string, subaccount string, market string, price double, size double, side string")
    got = {r["fill_id"]: (float(r["net_size"]), r["notional"], r["avg_price"]) for r in running_position(fills).collect()}
    assert got[5] == (0.0, 0.0, 0.0) and got[6] == (0.5, 0.005, 0.01) and got[7] == (0.75, 0.01, 0.01 / 0.75)
