"""Structured Streaming twins of the batch jobs.

* Results that a late row can change (book, bars, positions, open orders) are
  kept as revisions: each batch stores its events and computes the keys it
  touches again with the batch job, so the current result always equals the
  batch job over all events, however late or repeated they arrive.
* Exactly-once stores (trades, latency reports, hedge intents) use
  ``foreachBatch``: each batch is reduced, anti-joined with what the store
  already holds, and appended, so a replayed batch or record adds nothing.

Every function returns the started ``StreamingQuery``; the caller chooses the
trigger (``availableNow`` for catch-up runs) and the checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import bars as B
from tickforge.operators import book as BK
from tickforge.plans import accounts as A
from tickforge.plans import orderlog as OL
from tickforge.plans.features import unique_trades
from tickforge.session import materialize

INSTRUMENT = ["exchange", "symbol"]
KEY_BUCKETS = 32


def use_rocksdb(spark: SparkSession) -> None:
    """Keep the state of queries started from here on on disk, so that it may outgrow the executors' memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _start(df_writer, checkpoint: str, available_now: bool = True):
    w = df_writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def append_new(batch: DataFrame, path: str, keys: list[str]) -> None:
    """Append rows whose keys the store at ``path`` does not hold yet."""
    from pyspark.sql.utils import AnalysisException
    try:
        old = batch.sparkSession.read.schema(batch.schema).parquet(path)
    except AnalysisException:
        old = None
    new = batch if old is None else batch.join(old.select(*keys).distinct(), keys, "left_anti")
    new.write.mode("append").parquet(path)


# Results kept as revisions.

def _with_keys(rows: DataFrame, chosen: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where nulls match nulls."""
    named = chosen.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(named[f"_{k}"]) for k in keys])
    return rows.join(named, same, how)


def keep_revisions(events: DataFrame, job: Callable[[DataFrame], DataFrame], keys: list[str], store: str,
                   checkpoint: str, available_now: bool = True):
    """Keep ``job`` over all events so far in ``store``; ``current_rows`` reads it.

    ``job`` must treat every value of ``keys`` on its own and ignore repeated
    events.  A batch adds its events to ``store/events``, split by a hash of the
    keys, reads the parts its keys lie in, and adds the new rows of these keys to
    ``store/rows``.  Only then ``store/revisions`` names them as current, so a
    batch that is cut off and repeated changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, attempt = batch.sparkSession, uuid.uuid4().hex
        marks = {"batch": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)}
        part = F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).cast("int")
        (batch.withColumns({**marks, "part": part}).repartition("part")
         .write.mode("append").partitionBy("part").parquet(f"{store}/events"))
        seen = spark.read.schema(f"{_ddl(batch)}, batch long, attempt string, part int").parquet(f"{store}/events")
        touched = seen.where(F.col("attempt") == attempt).select(*keys, "part").distinct()
        parts = [r["part"] for r in touched.select("part").distinct().collect()]  # at most KEY_BUCKETS
        touched = touched.drop("part")
        known = _with_keys(seen.where(F.col("part").isin(parts)), touched, keys, "left_semi").select(*batch.columns)
        job(known).withColumns(marks).write.mode("append").parquet(f"{store}/rows")
        touched.withColumns(marks).write.mode("append").parquet(f"{store}/revisions")
    return _start(events.writeStream.foreachBatch(write), checkpoint, available_now)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def current_rows(spark: SparkSession, store: str, keys: list[str]) -> DataFrame:
    """The latest revision of every key in a store written by ``keep_revisions``."""
    rows = spark.read.parquet(f"{store}/rows")
    last = spark.read.parquet(f"{store}/revisions").groupBy(*keys).agg(F.max(F.struct("batch", "attempt")).alias("last"))
    return (_with_keys(rows, last, keys).where((F.col("batch") == F.col("last.batch")) & (F.col("attempt") == F.col("last.attempt")))
            .select(*[rows[c] for c in rows.columns if c not in ("batch", "attempt")]))


# Trades stored once.

def trade_identity(trades: DataFrame) -> DataFrame:
    """Trade rows with the store identity ``<epoch ms>-<trade_id>`` and 8 dp prices and sizes."""
    ident = F.concat(F.unix_millis("time").cast("string"), F.lit("-"), F.col("trade_id").cast("string"))
    return trades.select("exchange", "symbol", ident.alias("id"), "time", F.bround("price", 8).alias("price"),
                         F.bround("size", 8).alias("size"), "side", "seq")


def stream_trades(trades: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Append each (exchange, id) once to ``store``; the first arrival (lowest seq) wins."""
    def write(batch: DataFrame, batch_id: int) -> None:
        t = trade_identity(batch)
        first = t.groupBy("exchange", "id").agg(F.min_by(F.struct(*t.columns), "seq").alias("r")).select("r.*")
        append_new(first, store, ["exchange", "id"])
    return _start(trades.writeStream.foreachBatch(write), checkpoint, available_now)


def stream_bars(trades: DataFrame, store: str, checkpoint: str, period: int = 60, available_now: bool = True):
    """Anchored trade bars that have closed, per instrument; the last bar of each is still open and left out."""
    def closed(known: DataFrame) -> DataFrame:
        return B.anchored_trade_bars(unique_trades(known), period).where("is_closed").drop("is_closed")
    return keep_revisions(trades, closed, INSTRUMENT, store, checkpoint, available_now)


def positions_stream(fills: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Running position per subaccount and market; a fill id counts once."""
    return keep_revisions(fills, A.position_summary, ["subaccount", "market"], store, checkpoint, available_now)


def stream_open_orders(updates: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Open orders per subaccount; ``store/events`` holds every update with the batch that applied it."""
    return keep_revisions(updates, A.open_orders, ["subaccount"], store, checkpoint, available_now)


def stream_book(deltas: DataFrame, trades: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Top of book with update labels per instrument from the feed and trade streams."""
    feed = ["exchange", "symbol", "seq", "entry", "time", "local_time", "is_snapshot", "side", "price", "size"]
    both = deltas.select(*feed, F.lit(False).alias("is_trade")).unionByName(
        trades.select(*INSTRUMENT, "seq", F.lit(True).alias("is_trade")), allowMissingColumns=True)

    def labelled(known: DataFrame) -> DataFrame:
        trades = known.where("is_trade").select(*INSTRUMENT, "seq")
        return BK.classified_book(known.where("not is_trade").drop("is_trade"), trades).select(
            *INSTRUMENT, "seq", "time", "best_bid", "best_bid_size", "best_ask", "best_ask_size", "update", "has_trade")
    return keep_revisions(both, labelled, INSTRUMENT, store, checkpoint, available_now)


# Tickers kept current.

def stream_tickers(trades: DataFrame, store: str, checkpoint: str, periods: Sequence[int] = (14400, 86400),
                   late: str = "30 days", available_now: bool = True):
    """Keep the period tickers of the trade stream; ``current_tickers`` reads them.

    State holds one partial ticker per window (first and last trade, extremes, exact
    sums), so a late trade corrects its own window and no history is read again.  A trade
    counts once; its id is remembered until the stream is ``late`` past it, and trades
    that come later than that are left out.
    """
    use_rocksdb(trades.sparkSession)
    once = trades.withWatermark("time", late).dropDuplicates(["exchange", "trade_id", "time"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(store)
    return _start(B.period_ticker(once, periods).writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def current_tickers(spark: SparkSession, store: str) -> DataFrame:
    """The latest state of every window."""
    changes = spark.read.parquet(store)
    keys = [*INSTRUMENT, "period", "window_start"]
    figures = [c for c in changes.columns if c not in (*keys, "batch")]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*figures), "batch").alias("t")).select(*keys, "t.*")


# The dashboard's cache.

def stream_channel_cache(polls: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Keep the newest valid payload of every public channel; ``cached_channels`` reads it.

    Spark's aggregation state holds one payload per channel, so a late, older one changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(store)
    return _start(A.latest_by_channel(polls).writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def cached_channels(spark: SparkSession, store: str) -> DataFrame:
    """The current payload of every channel."""
    changes = spark.read.parquet(store)
    newest = changes.groupBy("channel").agg(F.max_by(F.struct("time", "poll_id", "payload"), F.struct("time", "poll_id")).alias("p"))
    return newest.select("channel", "p.*")


# Latency reports of newly landed logs.

def latency_stream(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Clean each batch of newly landed log files, report latencies and append each file once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        OL.append_latency_report(OL.latency_report(materialize(OL.clean_order_log(batch))), table)
    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


# Hedge requests.

def hedge_stream(requests: DataFrame, markets: DataFrame, polls: DataFrame, table: str, checkpoint: str,
                 available_now: bool = True):
    """Process each batch of hedge requests once: intents and reject reasons, keyed by stream id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(A.hedge_orders(batch, markets, polls), table, ["stream_id"])
    return _start(requests.writeStream.foreachBatch(write), checkpoint, available_now)
