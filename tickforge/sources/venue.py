"""Captured venue websocket messages routed by channel into typed tables.

Subscription acknowledgements, errors and messages without ``data`` are
dropped.  Trades arrive as arrays and are exploded; a liquidation flag is
accepted as a JSON boolean or the string "true".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICKER = "bid double, ask double, bidSize double, askSize double, last double, time double"
TRADE = "id long, price double, size double, side string, liquidation string, time string"
ORDER = ("id long, clientId string, market string, type string, side string, price double, size double, "
         "status string, filledSize double, remainingSize double, avgFillPrice double, createdAt string")
FILL = ("id long, market string, orderId long, tradeId long, price double, size double, side string, fee double, "
        "feeRate double, liquidity string, time string")
ENVELOPE = "channel string, market string, type string, data string"


def envelopes(lines: DataFrame, column: str = "value") -> DataFrame:
    """Messages that carry data, with their channel; control frames are dropped."""
    m = lines.select(F.from_json(F.col(column), ENVELOPE).alias("m")).select("m.*")
    return m.where(F.col("type").isin("update", "partial") & F.col("data").isNotNull()
                   & (F.col("data") != "null"))


def route(lines: DataFrame, column: str = "value") -> dict[str, DataFrame]:
    """Ticker, trade, order and fill tables from one capture."""
    e = envelopes(lines, column)
    ticker = e.where(F.col("channel") == "ticker").select(
        "market", F.from_json("data", TICKER).alias("d")).select(
        "market", "d.bid", "d.ask", F.col("d.bidSize").alias("bid_size"), F.col("d.askSize").alias("ask_size"),
        "d.last", F.timestamp_micros((F.col("d.time") * 1e6).cast("long")).alias("time"))
    trades = e.where(F.col("channel") == "trades").select(
        "market", F.explode(F.from_json("data", f"array<struct<{TRADE}>>")).alias("d")).select(
        "market", F.col("d.id").alias("trade_id"), "d.price", "d.size", "d.side",
        (F.lower(F.col("d.liquidation")) == "true").alias("liquidation"),
        F.try_to_timestamp(F.col("d.time")).alias("time"))
    orders = e.where(F.col("channel") == "orders").select(F.from_json("data", ORDER).alias("d")).select(
        F.col("d.id").alias("order_id"), F.col("d.clientId").alias("client_order_id"), "d.market", "d.type", "d.side",
        "d.price", "d.size", "d.status", F.col("d.filledSize").alias("filled_size"),
        F.col("d.remainingSize").alias("remaining_size"), F.col("d.avgFillPrice").alias("avg_fill_price"),
        F.try_to_timestamp(F.col("d.createdAt")).alias("time"))
    fills = e.where(F.col("channel") == "fills").select(F.from_json("data", FILL).alias("d")).select(
        F.col("d.id").alias("fill_id"), "d.market", F.col("d.orderId").alias("order_id"),
        F.col("d.tradeId").alias("trade_id"), "d.price", "d.size", "d.side", "d.fee", F.col("d.feeRate").alias("fee_rate"),
        "d.liquidity", F.try_to_timestamp(F.col("d.time")).alias("time"))
    return {"ticker": ticker, "trades": trades, "orders": orders, "fills": fills}


def routed_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All routed tables in one long form: channel, id, market, side, price, size, status, order id, time."""
    cols = ["channel", "id", "market", "side", "price", "size", "status", "order_id", "time"]
    o = tables["orders"].select(F.lit("orders").alias("channel"), F.col("order_id").alias("id"), "market", "side",
                                "price", "size", "status", "order_id", "time")
    f = tables["fills"].select(F.lit("fills").alias("channel"), F.col("fill_id").alias("id"), "market", "side",
                               "price", "size", F.lit(None).cast("string").alias("status"), "order_id", "time")
    t = tables["trades"].select(F.lit("trades").alias("channel"), F.col("trade_id").alias("id"), "market", "side",
                                "price", "size", F.lit(None).cast("string").alias("status"),
                                F.lit(None).cast("long").alias("order_id"), "time")
    k = tables["ticker"].select(F.lit("ticker").alias("channel"), F.lit(None).cast("long").alias("id"), "market",
                                F.lit(None).cast("string").alias("side"), F.col("last").alias("price"),
                                F.lit(None).cast("double").alias("size"), F.lit(None).cast("string").alias("status"),
                                F.lit(None).cast("long").alias("order_id"), "time")
    return o.unionByName(f).unionByName(t).unionByName(k).select(*cols)
