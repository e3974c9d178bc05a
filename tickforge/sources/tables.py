"""Declared schemas of the desk's tables and a reader that applies them.

Reading with a declared schema keeps the plan independent of file footers,
lets Catalyst prune columns at the scan, and makes a drifted file fail loudly
instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.session import configure

BOOK_DEPTH = 20


def _wide_book_schema(depth: int = BOOK_DEPTH) -> str:
    cols = ["time TIMESTAMP", "exchange STRING", "symbol STRING"]
    for side in ("Bid", "Ask"):
        for i in range(depth):
            cols += [f"{side}Price{i} DOUBLE", f"{side}Size{i} DOUBLE"]
    return ", ".join(cols)


SCHEMAS: dict[str, str] = {
    "markets": (
        "name STRING, exchange STRING, underlying STRING, type STRING, enabled BOOLEAN, "
        "price_increment DOUBLE, size_increment DOUBLE, expiry TIMESTAMP, listed_at TIMESTAMP, "
        "volume_usd_24h DOUBLE, maker_fee DOUBLE, taker_fee DOUBLE"),
    "book_deltas": (
        "exchange STRING, symbol STRING, seq BIGINT, entry INT, time TIMESTAMP, "
        "local_time TIMESTAMP, is_snapshot BOOLEAN, side STRING, price DOUBLE, size DOUBLE"),
    "book_snapshots": _wide_book_schema(),
    "trades": (
        "time TIMESTAMP, exchange STRING, symbol STRING, trade_id BIGINT, price DOUBLE, "
        "size DOUBLE, side STRING, liquidation BOOLEAN, seq BIGINT"),
    "minute_bars": (
        "feed STRING, symbol STRING, time BIGINT, open DOUBLE, close DOUBLE, high DOUBLE, "
        "low DOUBLE, volume DOUBLE"),
    "order_log_lines": "file STRING, line_no BIGINT, line STRING",
    "order_updates": (
        "update_id BIGINT, time TIMESTAMP, subaccount STRING, order_id BIGINT, market STRING, "
        "side STRING, type STRING, status STRING, client_order_id STRING, price DOUBLE, "
        "size DOUBLE, filled_size DOUBLE, remaining_size DOUBLE, avg_fill_price DOUBLE, "
        "is_snapshot BOOLEAN"),
    "fills": (
        "fill_id BIGINT, time STRING, subaccount STRING, market STRING, order_id BIGINT, "
        "trade_id BIGINT, price DOUBLE, size DOUBLE, side STRING, fee DOUBLE, fee_rate DOUBLE, "
        "liquidity STRING"),
    "account_polls": (
        "poll_id BIGINT, poll_time TIMESTAMP, subaccount STRING, endpoint STRING, payload STRING"),
    "hedge_requests": (
        "stream_id STRING, received_time TIMESTAMP, symbol STRING, size STRING, side STRING, "
        "subaccount STRING"),
    "fix_messages": (
        "session STRING, direction INT, seq_no BIGINT, recv_time TIMESTAMP, raw STRING"),
    "venue_messages": (
        "message_id BIGINT, recv_time TIMESTAMP, exchange STRING, connection STRING, raw STRING"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the desk's layout (``<root>/<name>.parquet``).

    Jobs compute calendar days and buckets in UTC, so reading also pins the
    session to the library's settings.
    """
    configure(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
