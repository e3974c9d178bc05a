"""Live alerts against the batch jobs, over several batches and a restart."""
from pyspark.sql import functions as F

from tickforge.plans import accounts as A
from tickforge.session import scratch_path
from tickforge.sources.tables import SCHEMAS, read_table
from tickforge.streaming.alerts import alerts_stream, raised_alerts


def rising_polls(spark):
    """Made up for the test: one market whose figures rise, repeat, stall and rise again, around a midnight."""
    figures = [(1, 1), (2, 2), (2, 2), (3, 3), (4, 4), (5, 4), (6, 5), (7, 6), (8, 7), (9, 8), (10, 9)]
    stats = '{"success":true,"result":[{"market":"UP-PERP","date":"","atBboFractionPassed":%f,"nearBboFractionPassed":%f}]}'
    rows = [(900000 + i, f"2025-02-{5 + i // 8:02d} {10 + i}:00:00", "mm", "mm_stats_day", stats % (b / 20, d / 20)) for i, (d, b) in enumerate(figures)]
    return spark.createDataFrame(rows, "poll_id long, poll_time string, subaccount string, endpoint string, payload string").withColumn(
        "poll_time", F.col("poll_time").cast("timestamp"))


def expected(updates, polls):
    idle = A.idle_market_alerts(updates).select(F.lit("idle"), "market", "check_time", "last_close_time", "seconds_late", F.lit(None), F.lit(None))
    rising = A.market_making_alerts(polls).select(F.lit("market_making"), "market", "poll_time", F.lit(None), F.lit(None), "deep_2", "bbo_2")
    return sorted(map(tuple, idle.collect() + rising.collect()), key=str)


def run(spark, folder, watched, store, checkpoint):
    source = lambda name: spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{name}")
    for query in alerts_stream(source("order_updates"), source("account_polls"), watched, store, checkpoint):
        query.awaitTermination()


def test_alerts_equal_batch_jobs_after_a_restart(spark, small):
    updates, polls = read_table(spark, small, "order_updates"), read_table(spark, small, "account_polls").unionByName(rising_polls(spark))
    folder, store, checkpoint = (scratch_path(spark, n) for n in ("feed", "alerts", "ckpt"))
    watched = updates.select("market")
    files = [(0, 30), (30, 35), (35, 100)]
    sizes = {"order_updates": ("time", updates), "account_polls": ("poll_time", polls)}
    ends = {n: df.agg(F.min(F.unix_micros(t)), F.max(F.unix_micros(t)) + 1).first() for n, (t, df) in sizes.items()}
    for i, (lo, hi) in enumerate(files):
        for name, (time, df) in sizes.items():
            first, last = ends[name]
            at = (F.unix_micros(time) - first) * 100 / (last - first)
            part = df.where((at >= lo) & (at < hi))
            # Every row is sent twice.
            part.unionByName(part).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
        if i != 1:
            run(spark, folder, watched, store, checkpoint)
    got = sorted(map(tuple, raised_alerts(spark, store).collect()), key=str)
    assert got == expected(updates, polls)
    assert [(r[2].day, r[2].hour, r[5]) for r in got if r[0] == "market_making"] == [(5, 13, 0.15), (5, 14, 0.2), (5, 17, 0.35), (6, 20, 0.5)]
