"""Retries of refused hedge requests: against a plain walk over the tables, and pending ones over a restart."""
import datetime as dt
import json
import time

from pyspark.sql import functions as F

from tickforge.plans.accounts import hedge_orders, hedge_retries
from tickforge.session import scratch_path
from tickforge.sources.tables import SCHEMAS, read_table
from tickforge.streaming.hedging import hedge_retry_stream


def notional(polls, subaccount, symbol, at):
    """Signed value held, from the latest readable positions poll."""
    best = None
    for r in polls:
        if r["endpoint"] == "positions" and r["subaccount"] == subaccount and r["poll_time"] <= at:
            try:
                body = json.loads(r["payload"])
            except ValueError:
                continue
            if body.get("success"):
                best = max(best or (r["poll_time"], -1, None), (r["poll_time"], r["poll_id"], body), key=lambda x: x[:2])
    return next((p["entryPrice"] * p["netSize"] for p in best[2]["result"] if p["future"] == symbol), 0.0) if best else 0.0


def test_like_plain_walk(spark, medium):
    requests, markets, polls = (read_table(spark, medium, n) for n in ("hedge_requests", "markets", "account_polls"))
    captured = polls.collect()
    asked = {r["stream_id"]: r for r in requests.collect()}
    want = []
    for r in hedge_orders(requests, markets, polls, limit=20.0).where("reason = 'notional_limit'").collect():
        a, at = asked[r["stream_id"]], r["received_time"] + dt.timedelta(seconds=60)
        first, again = (notional(captured, a["subaccount"], a["symbol"], t) for t in (r["received_time"], at))
        want.append((r["stream_id"], at, a["subaccount"], a["symbol"], first, again, "failed" if again > 20 else "intent"))
    got = hedge_retries(requests, markets, polls, limit=20.0).collect()
    assert want and sorted((*r[:6], r["status"]) for r in got) == sorted(want)
    assert all((r["signed_size"] is None) == (r["status"] == "failed") for r in got)


def test_pending_retry_survives_a_restart(spark):
    # Positions and requests made up for the test: the position shrinks half a minute after the requests.
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    polls = spark.createDataFrame([
        (i, at, "a", "positions", json.dumps({"success": True, "result": [{"future": "X-PERP", "entryPrice": 10.0, "netSize": size}]}))
        for i, (at, size) in enumerate([(now - dt.timedelta(hours=9), 600.0), (now - dt.timedelta(seconds=20), 5.0)])], SCHEMAS["account_polls"])
    markets = spark.createDataFrame([("X-PERP ",)], "name string")
    folder, table, checkpoint = (scratch_path(spark, n) for n in ("requests", "retries", "ckpt"))

    def send(*requests):
        rows = [(i, now - dt.timedelta(seconds=age), "X-PERP", "2.5", "sell", "a") for i, age in requests]
        spark.createDataFrame(rows, SCHEMAS["hedge_requests"]).coalesce(1).write.mode("append").parquet(folder)

    def run(**how):
        source = spark.readStream.schema(SCHEMAS["hedge_requests"]).parquet(folder)
        return hedge_retry_stream(source, markets, polls, table, checkpoint, **how)

    def stored():
        return sorted((r["stream_id"], r["retry_notional"], float(r["signed_size"] or 0), r["status"], r["order_type"], r["time_in_force"])
                      for r in spark.read.parquet(table).collect())

    send(("1-0", 3600), ("2-0", 30), ("2-0", 30))
    run().awaitTermination(60)
    assert stored() == [("1-0", 6000.0, 0.0, "failed", None, None)]  # the other one isn't due yet
    query = run(catch_up=False)  # goes on from the checkpoint; no new request arrives
    for _ in range(90):
        time.sleep(1)
        if len(stored()) == 2:
            break
    query.stop()
    send(("1-0", 3600), ("2-0", 30))  # sent once more
    run().awaitTermination(60)
    assert stored() == [("1-0", 6000.0, 0.0, "failed", None, None), ("2-0", 50.0, -2.5, "intent", "market", "ioc")]
    assert spark.read.parquet(table).where(F.col("first_notional") != 6000).count() == 0
