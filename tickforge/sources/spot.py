"""Captured websocket messages of the spot venue as trades, balances, orders, fills and period tickers.

One field, ``params`` or ``result``, holds an array, an object by coin, a number or a
text, depending on the message, so messages are parsed as VARIANT and every field is
taken with the type its message kind gives it.  A field that doesn't fit is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.json_text import parse_whole
from tickforge.session import scratch_path
from tickforge.sources.tables import read_table

VENUE = "gate-io"
KINDS = ("trade", "balance", "order", "fill", "ticker")
BALANCES, TICKERS = 4, (6, 7)  # ids of the requests whose replies carry data
FIELDS = {
    "kind": "string", "item": "int", "name": "string", "id": "bigint", "time": "timestamp", "side": "string",
    "price": "double", "size": "double", "left_size": "double", "fee": "double", "available": "double", "freeze": "double",
    "period": "int", "open": "double", "high": "double", "low": "double", "close": "double",
    "base_volume": "double", "quote_volume": "double"}


def _get(value: Column, path: str, kind: str = "double") -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", kind)


def _time(value: Column, path: str) -> Column:
    """Epoch seconds as a timestamp, to the nearest microsecond."""
    return F.timestamp_micros((F.round(_get(value, path, "decimal(30,12)"), 6) * 1_000_000).cast("bigint"))


def _item(kind: str, **values: Column) -> Column:
    """One output row; fields that its kind doesn't have are NULL."""
    values = {"kind": F.lit(kind), "item": F.lit(0), **values}
    return F.struct(*[values.get(name, F.lit(None)).cast(type_).alias(name) for name, type_ in FIELDS.items()])


def _balances(coins: Column, received: Column) -> Column:
    """Rows for an array of (coin, amounts) entries, counted by name."""
    named = F.array_sort(F.transform(coins, lambda e: F.struct(
        e["key"].alias("name"), _get(e["value"], "available").alias("available"), _get(e["value"], "freeze").alias("freeze"))))
    return F.transform(named, lambda b, i: _item("balance", item=i, name=b["name"], time=received, available=b["available"], freeze=b["freeze"]))


def spot_rows(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``FIELDS`` for everything that the venue's ``messages`` tell.

    A message id counts once; broken texts, refused requests and replies without data give nothing.
    """
    body, received = F.col("body"), F.col("recv_time")
    parsed = (messages.where(F.col("exchange") == VENUE).dropDuplicates(["message_id"])
              .select("message_id", "recv_time", parse_whole("raw").alias("body")))
    error = _get(body, "error", "variant")
    parsed = parsed.where(_get(body, "", "map<string,variant>").isNotNull() & (error.isNull() | F.is_variant_null(error)))

    method, reply = _get(body, "method", "string"), _get(body, "id", "bigint")
    market = _get(body, "params[0]", "string")
    trades = F.transform(F.reverse(_get(body, "params[1]", "array<variant>")), lambda t, i: _item(
        "trade", item=i, name=market, id=_get(t, "id", "bigint"), time=_time(t, "time"), side=_get(t, "type", "string"),
        price=_get(t, "price"), size=_get(t, "amount")))

    entries = F.flatten(F.transform(_get(body, "params", "array<map<string,variant>>"), F.map_entries))
    order = _get(body, "params[1]", "variant")
    event, filled = _get(body, "params[0]", "bigint"), _get(order, "filledAmount")
    shared = dict(name=_get(order, "market", "string"), id=_get(order, "id", "bigint"), time=_time(order, "mtime"),
                  side=F.when(_get(order, "type", "bigint") == 1, "sell").otherwise("buy"), price=_get(order, "price"))
    placed = F.array(_item("order", **shared, size=_get(order, "amount"), left_size=_get(order, "left")))
    traded = F.array(_item("fill", **shared, size=filled, fee=_get(order, "dealFee")))
    orders = F.when((event != 1) & (filled > 0), F.concat(placed, traded)).otherwise(placed)

    ticker = F.array(_item("ticker", time=received, period=_get(body, "result.period", "int"), **{
        ours: _get(body, f"result.{theirs}") for ours, theirs in {
            "open": "open", "high": "high", "low": "low", "close": "close", "base_volume": "baseVolume", "quote_volume": "quoteVolume"}.items()}))
    has_ticker = reply.isin(*TICKERS) & _get(body, "result", "map<string,variant>").isNotNull()
    rows = (F.when(method == "trades.update", trades)
            .when(method == "balance.update", _balances(entries, received))
            .when((method == "order.update") & _get(order, "", "map<string,variant>").isNotNull(), orders)
            .when(method.isNull() & (reply == BALANCES), _balances(F.map_entries(_get(body, "result", "map<string,variant>")), received))
            .when(method.isNull() & has_ticker, ticker))
    return parsed.select("message_id", F.inline(rows))


def write_spot_tables(rows: DataFrame, folder: str) -> None:
    """Write one table per kind, ``folder/kind=<kind>``, in one pass; only kinds that occur are replaced."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("kind").parquet(folder)


def read_spot_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All kinds again as one table."""
    types = ", ".join(f"{name} {kind}" for name, kind in FIELDS.items())
    return spark.read.schema(f"message_id bigint, {types}").parquet(folder).select("message_id", *FIELDS)


def parse_spot_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the captured spot messages as one table per kind, and return them."""
    folder = scratch_path(spark, "spot")
    write_spot_tables(spot_rows(read_table(spark, root, "venue_messages")), folder)
    return read_spot_tables(spark, folder)
