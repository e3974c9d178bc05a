"""Text files written by hand, and liquidation lists.  All contents are made up for the tests."""
import datetime as dt
import os

from tickforge.plans.market_data import flag_liquidations
from tickforge.sources.files import read_bars, read_listing_dates, read_ticks


def put(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_ticks(spark, scratch):
    put(f"{scratch}/market=A%2FUSD/day=2025-02-03/one.csv",
        "B,A/USD,ftx,7,1.5,10,0\nA,A/USD,ftx,8,0,1.1E1,86399999\nT,A/USD,ftx,,2,10.5,1000\nT,A/USD,ftx,,2,10.5,1000\n")
    put(f"{scratch}/market=007/day=2025-02-04/two.csv", "?,007,ftx,9,1,1,5\n")
    got = sorted(map(tuple, read_ticks(spark, scratch).collect()), key=str)
    at = lambda day, **since: dt.datetime(2025, 2, day) + dt.timedelta(**since)
    trade = ("A/USD", at(3, seconds=1), "trade", 0, 2.0, 10.5)
    assert got == sorted([("A/USD", at(3), "bid", 7, 1.5, 10.0), ("A/USD", at(3, days=1, milliseconds=-1), "ask", 8, 0.0, 11.0), trade, trade,
                          ("007", at(4, milliseconds=5), None, 9, 1.0, 1.0)], key=str)


def test_bars(spark, scratch):
    header = "time,open,close,high,low,volume\n"
    put(f"{scratch}/feed=x-1/x.csv", header + "60000,1,2,3,0.5,9\n60000,1,2,3,0.5,9\n120000,2,2,2,2,\n")
    put(f"{scratch}/feed=y/y.csv", header)
    minute = lambda n: dt.datetime(1970, 1, 1) + dt.timedelta(minutes=n)
    assert sorted(map(tuple, read_bars(spark, scratch).collect())) == [
        ("x-1", minute(1), 1.0, 3.0, 0.5, 2.0, 9.0), ("x-1", minute(2), 2.0, 2.0, 2.0, 2.0, 0.0)]


def test_listing_dates(spark, scratch):
    put(f"{scratch}/dates.txt", 'market | listed\n BTC-PERP   | 2019-07-20 00:00:00 \naLt"x"  |2020-01-02 03:04:05.000600\n')
    assert sorted(map(tuple, read_listing_dates(spark, f"{scratch}/dates.txt").collect())) == [
        ("BTC-PERP", dt.datetime(2019, 7, 20)), ('aLt"x"', dt.datetime(2020, 1, 2, 3, 4, 5, 600))]


def test_liquidations(spark):
    at = lambda day: dt.datetime(2025, 2, day, 12)
    trades = spark.createDataFrame(
        [("ftx", "A", 1, at(3), 1.0, 1.0, "buy", 1), ("ftx", "A", 1, at(3), 1.0, 1.0, "buy", 9), ("ftx", "A", 2, at(3), 1.0, 1.0, None, 2),
         ("ftx", "B", 3, at(3), 1.0, 1.0, "buy", 3), ("ftx", "A", 4, at(4), 1.0, 1.0, "sell", 4), ("gate-io", "A", 1, at(3), 1.0, 1.0, "buy", 5)],
        "exchange string, symbol string, trade_id long, time timestamp, price double, size double, side string, seq long")
    listed = spark.createDataFrame([("ftx", "A", at(3).date(), i) for i in (1, 1, 3, 4)], "exchange string, symbol string, day date, trade_id long")
    got = {(r["exchange"], r["trade_id"]): r["liquidation"] for r in flag_liquidations(trades, listed).collect()}
    assert got == {("ftx", 1): True, ("ftx", 2): False, ("ftx", 3): False, ("ftx", 4): False, ("gate-io", 1): False}
