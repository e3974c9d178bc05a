"""Normalised feed JSON lines to book events and trades.

One declared schema covers every message type; book messages explode their
levels in order (bids first, then asks) with ``posexplode``, trades become one
row each, and types other than book changes, non-quote book snapshots and
trades are ignored.  Prices are read as text and cast to an 8-decimal
number, so the level key is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL = "array<struct<price:string,amount:string>>"
FEED_SCHEMA = (f"type string, name string, exchange string, symbol string, isSnapshot boolean, "
               f"timestamp string, localTimestamp string, bids {LEVEL}, asks {LEVEL}, "
               f"id string, price string, amount string, side string, seq bigint")


def _num(c):
    return c.cast("decimal(38,8)").cast("double")


def parse_normalized_feed(lines: DataFrame, column: str = "value") -> DataFrame:
    """Book events (one per level) and trades from JSON lines, with a ``kind`` column."""
    m = lines.select(F.from_json(F.col(column), FEED_SCHEMA).alias("m")).select("m.*")
    book = m.where((F.col("type") == "book_change")
                   | ((F.col("type") == "book_snapshot") & (F.coalesce(F.col("name"), F.lit("")) != "quote")))
    snap = (F.col("type") == "book_snapshot") | F.coalesce(F.col("isSnapshot"), F.lit(False))
    levels = F.concat(
        F.transform(F.coalesce("bids", F.array().cast(LEVEL)), lambda x: F.struct(F.lit("bid").alias("side"), x["price"].alias("price"), x["amount"].alias("amount"))),
        F.transform(F.coalesce("asks", F.array().cast(LEVEL)), lambda x: F.struct(F.lit("ask").alias("side"), x["price"].alias("price"), x["amount"].alias("amount"))))
    b = book.select("exchange", "symbol", "seq", snap.alias("is_snapshot"),
                    F.to_timestamp("timestamp").alias("time"), F.to_timestamp("localTimestamp").alias("local_time"),
                    F.posexplode(levels).alias("entry", "lv"))
    events = b.select(F.lit("book").alias("kind"), "exchange", "symbol", "seq", F.col("entry").cast("int").alias("entry"),
                      "time", "local_time", "is_snapshot", F.col("lv.side").alias("side"),
                      _num(F.col("lv.price")).alias("price"), _num(F.col("lv.amount")).alias("size"),
                      F.lit(None).cast("bigint").alias("trade_id"))
    t = m.where(F.col("type") == "trade")
    trades = t.select(F.lit("trade").alias("kind"), "exchange", "symbol", "seq", F.lit(0).alias("entry"),
                      F.to_timestamp("timestamp").alias("time"), F.to_timestamp("localTimestamp").alias("local_time"),
                      F.lit(None).cast("boolean").alias("is_snapshot"), "side", _num(F.col("price")).alias("price"),
                      _num(F.col("amount")).alias("size"), F.col("id").cast("bigint").alias("trade_id"))
    return events.unionByName(trades)
