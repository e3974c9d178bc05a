"""Live alerts from keyed state: idle markets and rising market-making figures.

* A watched market is checked on a fixed time grid.  Its checks are timers on event
  time, so they come due through the updates of other markets as well, and a market that
  sends nothing still alerts.
* Updates wait in state until the watermark passes a check; then the market's open
  orders and last close as of that check are known, and the check is judged once.
* Market-making readings are judged as they arrive; a repeated poll is not newer than
  the last one and is passed over.

State and results are tied to the query's checkpoint: after a restart both go on where
they stopped, and no alert is written twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tickforge.plans.accounts import market_making_readings
from tickforge.session import ship_package
from tickforge.streaming.streams import use_rocksdb

SECOND = 1_000_000
DAY = 86_400 * SECOND
ALERT = ("kind string, market string, alert_time timestamp, last_close_time timestamp, seconds_late double, "
         "deep double, bbo double")


class IdleMarket(StatefulProcessor):
    """Checks one market every ``every`` microseconds from ``start`` on; its state clears at UTC midnight."""

    def __init__(self, start: int, every: int):
        self.start, self.every = start, every

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "time long, update_id long, order string, status string")
        self.open = handle.getMapState("open", "order string", "time long")
        self.last = handle.getValueState("last", "next_check long, day long, last_close long, n_open long")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.last.update((self.start, 0, None, 0))
        self._wait_for(self.start)

    def handleInputRows(self, key, rows, timerValues):
        if self.last.exists():  # the market is watched
            new = [(r.time, r.update_id, r.order, r.status) for r in rows if not r.is_snapshot]
            if new:
                self.waiting.appendList(new)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        check, day, last_close, n_open = self.last.get()
        waiting = sorted(set(self.waiting.get())) if self.waiting.exists() else []
        # The watermark stays a millisecond behind the latest update, which may lie on the check itself.
        now, at = (timerValues.getCurrentWatermarkInMs() + 1) * 1000, 0
        while check <= now:
            while at < len(waiting) and waiting[at][0] <= check:
                time, _, order, status = waiting[at]
                at += 1
                if time // DAY != day:
                    day, last_close, n_open = time // DAY, None, 0
                    self.open.clear()
                is_open, was_open = status in ("new", "open"), n_open > 0 and self.open.containsKey((order,))
                if is_open and not was_open:
                    self.open.updateValue((order,), (time,))
                elif was_open and not is_open:
                    self.open.removeKey((order,))
                n_open += is_open - was_open
                last_close = time if status == "closed" else last_close
            if check // DAY != day:
                day, last_close, n_open = check // DAY, None, 0
                self.open.clear()
            if not n_open and (last_close is None or check - last_close > self.every):
                yield Row(market=key[0], check=check, last_close=last_close)
            check += self.every
        self.waiting.put(waiting[at:]) if waiting[at:] else self.waiting.clear()
        self.last.update((check, day, last_close, n_open))
        self._wait_for(check)

    def _wait_for(self, check: int) -> None:
        self.handle.registerTimer(check // 1000 - 2)

    def close(self) -> None:
        pass


class RisingReadings(StatefulProcessor):
    """Alerts when a market's last three distinct readings of a UTC day rise in both figures."""

    def init(self, handle) -> None:
        self.last = handle.getValueState("last", "time long, poll_id long")
        self.kept = handle.getListState("kept", "deep double, bbo double")

    def handleInputRows(self, key, rows, timerValues):
        last = self.last.get() if self.last.exists() else (-1, -1)
        kept = list(self.kept.get()) if self.kept.exists() else []
        for r in sorted(rows, key=lambda r: (r.time, r.poll_id)):
            if (r.time, r.poll_id) <= tuple(last):
                continue
            if r.time // DAY != last[0] // DAY:
                kept = []
            last = (r.time, r.poll_id)
            if kept and tuple(kept[-1]) == (r.deep, r.bbo):
                continue
            kept = [*kept[-2:], (r.deep, r.bbo)]
            figures = [x for reading in kept for x in reading]
            if len(kept) == 3 and None not in figures and all(a[i] < b[i] for a, b in zip(kept, kept[1:]) for i in (0, 1)):
                yield Row(market=key[0], time=r.time, deep=r.deep, bbo=r.bbo)
        self.last.update(tuple(last))
        if kept:
            self.kept.put([tuple(k) for k in kept])

    def close(self) -> None:
        pass


def idle_alerts(updates: DataFrame, watched: DataFrame, start: dt.datetime = dt.datetime(2025, 2, 3), every: int = 2400,
                delay: str = "1 millisecond") -> DataFrame:
    """Stream of alerts for ``watched`` markets without an open order or a close in the last ``every`` seconds.

    ``updates`` may be late by ``delay``; a check waits that long, and later rows are left out.
    """
    first = int(start.replace(tzinfo=dt.timezone.utc).timestamp()) * SECOND
    order = F.concat_ws("/", F.col("order_id").cast("string"), "subaccount")
    rows = (updates.withWatermark("time", delay).withColumn("event_time", F.col("time"))
            .select("event_time", "market", F.unix_micros("time").alias("time"), "update_id", order.alias("order"), "status", "is_snapshot"))
    found = rows.groupBy("market").transformWithState(
        IdleMarket(first, every * SECOND), "market string, check long, last_close long", "Append", "EventTime",
        initialState=watched.select("market").distinct().groupBy("market"))
    return found.select(F.lit("idle").alias("kind"), "market", F.timestamp_micros("check").alias("alert_time"),
                        F.timestamp_micros("last_close").alias("last_close_time"),
                        ((F.col("check") - F.col("last_close")) / SECOND).alias("seconds_late"),
                        F.lit(None).cast("double").alias("deep"), F.lit(None).cast("double").alias("bbo"))


def market_making_alerts(polls: DataFrame) -> DataFrame:
    """Stream of alerts for markets whose pass fractions rise in three distinct readings of a day."""
    rows = market_making_readings(polls).select("market", F.unix_micros("poll_time").alias("time"), "poll_id", "deep", "bbo")
    found = rows.groupBy("market").transformWithState(
        RisingReadings(), "market string, time long, deep double, bbo double", "Append", "None")
    return found.select(F.lit("market_making").alias("kind"), "market", F.timestamp_micros("time").alias("alert_time"),
                        F.lit(None).cast("timestamp").alias("last_close_time"), F.lit(None).cast("double").alias("seconds_late"),
                        "deep", "bbo")


def alerts_stream(updates: DataFrame, polls: DataFrame, watched: DataFrame, store: str, checkpoint: str,
                  available_now: bool = True) -> list[StreamingQuery]:
    """Write both kinds of alerts below ``store`` as they are raised; ``raised_alerts`` reads them."""
    spark = updates.sparkSession
    ship_package(spark)
    use_rocksdb(spark)
    out = []
    for name, alerts in {"idle": idle_alerts(updates, watched), "market_making": market_making_alerts(polls)}.items():
        writer = alerts.writeStream.format("parquet").option("path", f"{store}/{name}").option("checkpointLocation", f"{checkpoint}/{name}")
        out.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return out


def raised_alerts(spark: SparkSession, store: str) -> DataFrame:
    """All alerts raised so far."""
    read = lambda name: spark.read.schema(ALERT).parquet(f"{store}/{name}")
    return read("idle").unionByName(read("market_making"))
