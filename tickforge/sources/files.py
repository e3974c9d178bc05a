"""Readers for text files that venues and backtests hand over: ticks, bars and listing dates.

Every file is read with a declared schema; fields count by position.  Market, feed and
day come from the folder names (``market=BTC-PERP/day=2025-02-03``), so a filter on them
skips whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TICK_LINE = "event string, symbol string, exchange string, id bigint, quantity double, price double, timestamp bigint"
TICK_KINDS = {"B": "bid", "A": "ask", "T": "trade"}
BAR_LINE = "time bigint, open double, close double, high double, low double, volume double"


def read_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Order-by-order ticks from headerless CSV files below ``market=<name>/day=<date>``.

    A line has the event (B, A or T), symbol, exchange, order id, quantity, price and
    the milliseconds since midnight.  Every line gives one row, equal ones too; trades
    have order id 0, and an unknown event has no kind.
    """
    lines = spark.read.schema(f"{TICK_LINE}, market string, day date").csv(folder)
    kind = F.create_map(*[F.lit(x) for pair in TICK_KINDS.items() for x in pair])[F.col("event")]
    midnight = F.unix_micros(F.col("day").cast("timestamp"))
    return lines.select("market", F.timestamp_micros(midnight + F.col("timestamp") * 1000).alias("time"), kind.alias("kind"),
                        F.coalesce("id", F.lit(0)).cast("bigint").alias("order_id"), F.col("quantity").alias("qty"), "price")


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars from CSV files with a header below ``feed=<name>``; close comes before high and low.

    Repeated bars count once, and an empty volume is 0.
    """
    lines = spark.read.schema(f"{BAR_LINE}, feed string").option("header", True).csv(folder)
    return lines.dropDuplicates(["feed", "time"]).select(
        "feed", F.timestamp_millis("time").alias("time"), "open", "high", "low", "close", F.coalesce("volume", F.lit(0.0)).alias("volume"))


def read_listing_dates(spark: SparkSession, path: str) -> DataFrame:
    """``market, listed_at`` from a text file with a header and ``name | yyyy-MM-dd HH:mm:ss[.ffffff]`` lines, in UTC."""
    lines = spark.read.schema("market string, listed_at string").option("header", True).option("sep", "|").option("quote", "").csv(path)
    return lines.select(F.trim("market").alias("market"), F.try_to_timestamp(F.trim("listed_at")).alias("listed_at"))
