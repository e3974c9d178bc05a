"""The newest payload per channel, as a batch job and as a live cache fed in the wrong order."""
import json

from tickforge.plans.accounts import latest_by_channel
from tickforge.session import scratch_path
from tickforge.sources.tables import SCHEMAS, read_table
from tickforge.streaming.streams import cached_channels, stream_channel_cache


def walk(polls):
    best = {}
    for r in polls:
        try:
            body = json.loads(r["payload"])
        except ValueError:
            continue
        if not (isinstance(body, dict) and body.get("success") is False):
            key = f"public:{r['endpoint']}:{r['subaccount']}"
            best[key] = max(best.get(key, (r["poll_time"], -1, "")), (r["poll_time"], r["poll_id"], r["payload"]))
    return sorted((k, *v) for k, v in best.items())


def test_payloads_by_hand(spark):
    # Payloads made up for the test, some deliberately broken.
    payloads = ['{"success": true, "result": 1}', '{"result": 2}', '{"success": true, "result": 3} junk', '{"success": false}', '{"success": tr', '{"a":1},{"b":2}', ""]
    polls = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "poll_id long, payload string").selectExpr(
        "poll_id", "timestamp_seconds(poll_id) as poll_time", "'x' as subaccount", "'account' as endpoint", "payload")
    assert [r["payload"] for r in latest_by_channel(polls).collect()] == ['{"result": 2}']


def test_live_cache_in_reverse_order(spark, small):
    polls = read_table(spark, small, "account_polls")
    assert sorted(map(tuple, latest_by_channel(polls).collect())) == walk(polls.collect())
    folder, store, checkpoint = (scratch_path(spark, n) for n in ("polls", "channels", "ckpt"))
    for part in (2, 1, 0):
        polls.where(f"poll_id % 1000 div 400 = {part}").coalesce(1).write.mode("append").parquet(folder)
        source = spark.readStream.schema(SCHEMAS["account_polls"]).parquet(folder)
        stream_channel_cache(source, store, checkpoint).awaitTermination()  # a restart each time
    assert sorted(map(tuple, cached_channels(spark, store).collect())) == walk(polls.collect())
