"""Bars: de-duplication, gap filling, resampling, count roll-ups, anchored trade bars and tickers."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.operators.scan import ScanState, keyed_scan, neighbour, running_index

MINUTE_US = 60_000_000


def day_bucket():
    """Daily buckets of bar time, used to split skew-safe neighbours and positions."""
    return F.expr("unix_micros(time) div 86400000000")


def clean_bars(raw: DataFrame) -> DataFrame:
    """One bar per (feed, minute): repeated rows collapse, NULL volume is 0, time becomes a timestamp."""
    return (raw.dropDuplicates(["feed", "time"])
            .select("feed", "symbol", F.timestamp_millis("time").alias("time"), "open", "high", "low", "close",
                    F.coalesce("volume", F.lit(0.0)).alias("volume")))


def fill_bar_gaps(bars: DataFrame) -> DataFrame:
    """Every minute from a feed's first to its last bar; a missing minute copies the bar before it.

    Each bar is expanded over the minutes until the next bar, found with a
    skew-safe neighbour join rather than a window over the whole feed.
    """
    x = neighbour(bars, ["feed"], ["time"], ["time"], day_bucket()).withColumnRenamed("next_time", "_next")
    last = F.when(F.col("_next").isNull(), F.col("time")).otherwise(
        F.timestamp_micros(F.unix_micros("_next") - MINUTE_US))
    x = x.select("feed", "open", "high", "low", "close", "volume", "time",
                 F.explode(F.sequence(F.col("time"), last, F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    return x.select("feed", F.col("minute").alias("time"), "open", "high", "low", "close", "volume",
                    (F.col("minute") != F.col("time")).alias("is_filled"))


def resample_bars(filled: DataFrame, width: int = 15, last_n: int | None = None) -> DataFrame:
    """Gap-filled minutes to ``width``-minute bars; each feed's earliest, possibly partial, bar is dropped."""
    x = filled
    if last_n is not None:
        w = Window.partitionBy("feed").orderBy(F.col("time").desc())
        x = x.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= last_n).drop("_rn")
    step = width * MINUTE_US
    bucket = F.timestamp_micros(F.floor(F.unix_micros("time") / step).cast("long") * step)
    g = x.groupBy("feed", bucket.alias("time")).agg(
        F.min_by("open", "time").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "time").alias("close"), F.sum("volume").alias("volume"))
    first = g.groupBy("feed").agg(F.min("time").alias("_first"))
    return g.join(first, "feed").where(F.col("time") > F.col("_first")).drop("_first")


def pct_change(bars: DataFrame, column: str = "close") -> DataFrame:
    """``x / previous - 1`` per feed; NULL on the first bar or after a zero."""
    x = neighbour(bars.select("feed", "time", column), ["feed"], ["time"], [column], day_bucket(), -1, "prev_")
    return x.select("feed", "time", column, (F.try_divide(F.col(column), F.col("prev_" + column)) - 1).alias("pct"))


def rollup_candles(bars: DataFrame, n: int = 3) -> DataFrame:
    """Every ``n`` consecutive candles become one, stamped with the last time; incomplete groups wait."""
    x = running_index(bars, ["feed"], ["time"], day_bucket(), "_i").withColumn("_g", F.floor((F.col("_i") - 1) / n))
    g = x.groupBy("feed", "_g").agg(
        F.count(F.lit(1)).alias("_n"), F.max("time").alias("time"), F.min_by("open", "time").alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.max_by("close", "time").alias("close"),
        F.sum("volume").alias("volume"), F.sum(F.col("close") * F.col("volume")).alias("_pv"))
    return (g.where(F.col("_n") == n)
            .select("feed", "time", "open", "high", "low", "close", "volume",
                    F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume")).alias("vwap")))


class _AnchoredBars(ScanState):
    """A bar opens with a trade and closes at the first trade more than ``period`` whole seconds later."""

    def __init__(self, key, period: int):
        super().__init__(key)
        self.period = period
        self.bar = None
        self.rows = []

    def _close(self, closed: bool):
        b = self.bar
        self.rows.append([*self.key, b[0], b[2], b[3], b[4], b[5], b[6], b[7], closed])

    def feed(self, chunk: pd.DataFrame):
        secs = chunk["secs"].to_numpy()
        times = chunk["time"].to_numpy()
        prices = chunk["price"].to_numpy(dtype=float)
        sizes = chunk["size"].to_numpy(dtype=float)
        for i in range(len(chunk)):
            p, s = prices[i], sizes[i]
            if self.bar is not None and secs[i] - self.bar[1] > self.period:
                self._close(True)
                self.bar = None
            if self.bar is None:
                self.bar = [times[i], secs[i], p, p, p, p, s, 1]
            else:
                b = self.bar
                b[3] = max(b[3], p)
                b[4] = min(b[4], p)
                b[5] = p
                b[6] += s
                b[7] += 1
        out, self.rows = self.rows, []
        return self._frame(out)

    def finish(self):
        if self.bar is None:
            return None
        self._close(False)
        out, self.rows = self.rows, []
        return self._frame(out)

    @staticmethod
    def _frame(rows):
        return pd.DataFrame(rows, columns=["exchange", "symbol", "open_time", "open", "high", "low", "close",
                                           "volume", "trade_count", "is_closed"])


def anchored_trade_bars(trades: DataFrame, period: int = 60) -> DataFrame:
    """Bars anchored at their first trade, per instrument in seq order (the last one is still open)."""
    x = trades.select("exchange", "symbol", "seq", "time", "price", "size",
                      F.unix_seconds("time").alias("secs"))
    schema = ("exchange string, symbol string, open_time timestamp, open double, high double, low double, "
              "close double, volume double, trade_count bigint, is_closed boolean")
    return keyed_scan(x, ["exchange", "symbol"], ["seq"], lambda k: _AnchoredBars(k, period), schema)


_DEC = "decimal(18,8)"


def period_ticker(trades: DataFrame, periods: Sequence[int] = (14400, 86400)) -> DataFrame:
    """Fixed UTC-window tickers: OHLC, base and quote volume (cents) and change, all periods in one pass.

    Volumes are summed as exact decimals, so the half-even cents rounding does
    not depend on the order in which partial sums meet.
    """
    p = F.explode(F.array(*[F.lit(x) for x in periods])).alias("period")
    x = trades.select("*", p)
    start = F.timestamp_seconds(F.floor(F.unix_seconds("time") / F.col("period")).cast("long") * F.col("period"))
    order = F.struct("time", "seq")
    # Beyond ten integer digits the exact product has no room, and a double's digits are used up anyway.
    exact = F.col("price").try_cast(_DEC) * F.col("size").try_cast(_DEC)
    g = x.groupBy("exchange", "symbol", F.col("period").cast("int").alias("period"), start.alias("window_start")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum(F.col("size").cast("decimal(28,8)")).alias("_base"),
        F.sum(F.coalesce(exact, (F.col("price") * F.col("size")).cast("decimal(38,16)"))).alias("_quote"))
    change = F.col("close") - F.col("open")
    return g.select("exchange", "symbol", "period", "window_start", "open", "high", "low", "close",
                    F.bround("_base", 2).cast("double").alias("base_volume"),
                    F.bround("_quote", 2).cast("double").alias("quote_volume"),
                    change.alias("change"), (F.try_divide(change, F.col("open")) * 100).alias("change_pct"))


def align_timeframes(fast: DataFrame, slow: DataFrame, fast_minutes: int = 15, slow_minutes: int = 60) -> DataFrame:
    """Each fast bar with the latest slow bar that ended at or before the fast bar's end.

    Resampled bars are dense, so that slow bar starts at the slow boundary at
    or before ``fast_end - slow_width``: an equi-join, not a range join.
    """
    shift = (slow_minutes - fast_minutes) * MINUTE_US
    step = slow_minutes * MINUTE_US
    key = F.timestamp_micros(F.floor((F.unix_micros("time") - shift) / step).cast("long") * step)
    f = fast.select("feed", "time", "close", key.alias("slow_time"))
    s = slow.select("feed", F.col("time").alias("slow_time"), F.col("open").alias("slow_open"),
                    F.col("high").alias("slow_high"), F.col("low").alias("slow_low"),
                    F.col("close").alias("slow_close"))
    j = f.join(s, ["feed", "slow_time"], "left")
    return j.select("feed", "time", "close", F.when(F.col("slow_open").isNotNull(), F.col("slow_time")).alias("slow_time"),
                    "slow_open", "slow_high", "slow_low", "slow_close")


# Reference SQL (DuckDB) over trades: four-hour and daily tickers.
PERIOD_TICKER_SQL = """
WITH t AS (
  SELECT exchange, trade_id, arg_min(symbol, seq) AS symbol, arg_min(time, seq) AS time,
    arg_min(price, seq) AS price, arg_min(size, seq) AS size, min(seq) AS seq
  FROM trades GROUP BY exchange, trade_id
), x AS (
  SELECT t.*, p.period, make_timestamp(CAST(floor(epoch(time) / p.period) AS BIGINT) * p.period * 1000000) AS w
  FROM t CROSS JOIN (VALUES (14400), (86400)) AS p(period)
)
SELECT exchange, symbol, CAST(period AS INTEGER) AS period, w AS window_start,
  arg_min(price, (time, seq)) AS open, max(price) AS high, min(price) AS low, arg_max(price, (time, seq)) AS close,
  CAST(round_even(sum(CAST(size AS DECIMAL(18,8))), 2) AS DOUBLE) AS base_volume,
  CAST(round_even(sum(CAST(CAST(price AS DECIMAL(18,8)) AS DECIMAL(38,8))
                      * CAST(CAST(size AS DECIMAL(18,8)) AS DECIMAL(38,8))), 2) AS DOUBLE) AS quote_volume,
  arg_max(price, (time, seq)) - arg_min(price, (time, seq)) AS change,
  (arg_max(price, (time, seq)) - arg_min(price, (time, seq))) / arg_min(price, (time, seq)) * 100 AS change_pct
FROM x GROUP BY exchange, symbol, period, w
"""
