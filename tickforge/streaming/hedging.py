"""Retries of refused hedge requests, a minute after each came in.

A request waits in keyed state behind a timer on the clock, so it comes due without any
further request, and a restart neither loses nor repeats it.  Requests that are already
older than that, as in a replay, are due at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tickforge.plans.accounts import hedge_retries
from tickforge.session import ship_package
from tickforge.streaming.streams import append_new, use_rocksdb

REQUEST = "received long, symbol string, size string, side string, subaccount string"
REMEMBER = 7 * 86_400_000  # milliseconds for which a request id is known as retried


class RetryLater(StatefulProcessor):
    """Hands on each request once, ``wait`` seconds after it was received."""

    def __init__(self, wait: int):
        self.wait = wait

    def init(self, handle) -> None:
        self.handle = handle
        self.pending = handle.getValueState("pending", REQUEST)
        self.done = handle.getValueState("done", "received long", REMEMBER)

    def handleInputRows(self, key, rows, timerValues):
        first = next(rows)  # the others are copies
        for _ in rows:
            pass
        if self.pending.exists() or self.done.exists():
            return
        request = (first.received, first.symbol, first.size, first.side, first.subaccount)
        due = first.received // 1000 + self.wait * 1000
        if due <= timerValues.getCurrentProcessingTimeInMs():
            yield self._hand_on(key, request)
        else:
            self.pending.update(request)
            self.handle.registerTimer(due)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        if self.pending.exists():
            request = self.pending.get()
            self.pending.clear()
            yield self._hand_on(key, request)

    def _hand_on(self, key, request) -> Row:
        self.done.update((request[0],))
        return Row(**dict(zip(("stream_id", "received", "symbol", "size", "side", "subaccount"), (key[0], *request))))

    def close(self) -> None:
        pass


def hedge_retry_stream(requests: DataFrame, markets: DataFrame, polls: DataFrame, table: str, checkpoint: str,
                       wait: int = 60, catch_up: bool = True) -> StreamingQuery:
    """Append the retry of every request that the position limit refused to ``table``, once per stream id.

    With ``catch_up`` the query ends after one batch of all that is there; what isn't due yet stays pending for the next run.
    """
    spark = requests.sparkSession
    ship_package(spark)
    use_rocksdb(spark)
    rows = requests.withColumn("received", F.unix_micros("received_time")).select("stream_id", "received", "symbol", "size", "side", "subaccount")
    # After a restart, timers only come due in a batch.  The clock's rows start one; none of them is kept.
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load().where("value < 0")
    rows = rows.unionByName(clock.select(F.col("value").cast("string").alias("stream_id")), allowMissingColumns=True)
    due = rows.groupBy("stream_id").transformWithState(RetryLater(wait), f"stream_id string, {REQUEST}", "Append", "ProcessingTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        ready = batch.withColumn("received_time", F.timestamp_micros("received")).drop("received").persist()
        append_new(hedge_retries(ready, markets, polls, wait), table, ["stream_id"])
        ready.unpersist()

    writer = due.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(once=True) if catch_up else writer.trigger(processingTime="5 seconds")).start()
