import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickforge.operators.scan import ScanState, carry_forward, keyed_scan, neighbour, running_index, running_total, segmented_total


def frame(spark, n=3000, keys=3, seed=7):
    rnd = random.Random(seed)
    rows = [(f"k{rnd.randrange(keys)}", i, rnd.choice([None, rnd.randrange(100)])) for i in range(n)]
    return spark.createDataFrame(rows, "k string, o bigint, v int")


def test_carry_forward_equals_plain_window(spark):
    df = frame(spark)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    exp = {(r.k, r.o): r.e for r in df.withColumn("e", F.last("v", ignorenulls=True).over(w)).collect()}
    got = {(r.k, r.o): r.c for r in carry_forward(df, ["k"], ["o"], F.col("v"), "c", F.expr("o div 97")).collect()}
    assert got == exp


def test_carry_forward_exclusive_is_lag(spark):
    df = frame(spark).withColumn("s", F.struct("o", "v"))
    w = Window.partitionBy("k").orderBy("o")
    exp = {(r.k, r.o): r.e for r in df.withColumn("e", F.lag("s").over(w)).collect()}
    got = {(r.k, r.o): r.c for r in carry_forward(df, ["k"], ["o"], F.col("s"), "c", F.expr("o div 53"),
                                                     inclusive=False).collect()}
    assert got == exp


def test_running_index_equals_row_number(spark):
    df = frame(spark)
    w = Window.partitionBy("k").orderBy("o")
    exp = {(r.k, r.o): r.e for r in df.withColumn("e", F.row_number().over(w)).collect()}
    got = {(r.k, r.o): r.idx for r in running_index(df, ["k"], ["o"], F.expr("o div 101")).collect()}
    assert got == exp


def test_helpers_keep_null_keys_and_null_buckets_like_windows(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice([None, "a", "b"]), i, rnd.choice([None, rnd.randrange(50)])) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, o bigint, v int")
    bucket = F.when(F.col("o") % 7 != 0, F.expr("o div 61"))
    w = Window.partitionBy("k").orderBy(bucket.asc_nulls_first(), "o")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    exp = {(r.k, r.o): (r.i, r.s, r.c, r.p) for r in df.select(
        "k", "o", F.row_number().over(w).alias("i"), F.sum("v").over(upto).alias("s"),
        F.last("v", ignorenulls=True).over(upto).alias("c"), F.lag("v").over(w).alias("p")).collect()}
    # Within a key the order is (bucket, o), which the helpers require to be non-decreasing in bucket.
    x = df.withColumn("_b", F.coalesce(bucket, F.lit(-1)))
    x = running_index(x, ["k"], ["_b", "o"], bucket, "i")
    x = running_total(x, ["k"], ["_b", "o"], F.col("v"), bucket, "s")
    x = carry_forward(x, ["k"], ["_b", "o"], F.col("v"), "c", bucket)
    x = neighbour(x, ["k"], ["_b", "o"], ["v"], bucket, offset=-1, prefix="p_")
    got = {(r.k, r.o): (r.i, r.s, r.c, r.p_v) for r in x.collect()}
    assert len(got) == len(rows)
    assert got == exp


class _Sum(ScanState):
    def __init__(self, key):
        super().__init__(key)
        self.total = 0

    def feed(self, chunk):
        vals = chunk["v"].fillna(0).astype(int).cumsum() + self.total
        self.total = int(vals.iloc[-1])
        return pd.DataFrame({"k": self.key[0], "o": chunk["o"].to_numpy(), "s": vals.to_numpy()})


def test_keyed_scan_keeps_state_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "128")
    try:
        df = frame(spark, n=5000)
        got = {(r.k, r.o): r.s for r in keyed_scan(df, ["k"], ["o"], _Sum, "k string, o bigint, s long",
                                                  partitions=4).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    exp = {(r.k, r.o): r.e for r in df.withColumn("e", F.sum(F.coalesce("v", F.lit(0))).over(w)).collect()}
    assert got == exp


def test_segmented_total_equals_plain_walk(spark):
    rnd = random.Random(12)
    rows = [(rnd.choice([None, "a", "b"]), i, rnd.choice([None, rnd.randrange(50)]), rnd.random() < rnd.choice([0.001, 0.3])) for i in range(2000)]
    total, anew, want = {}, {}, {}
    for k, o, v, cut in rows:
        anew[k] = (0 if cut else anew.get(k, 0)) + (v or 0)
        total[k] = total.get(k, 0) + (v or 0)
        want[o] = (total[k], anew[k])
        total[k] = 0 if cut else total[k]
    df = spark.createDataFrame(rows, "k string, o bigint, v int, e boolean")
    for width in (7, 61, 5000):
        got = segmented_total(df, ["k"], ["o"], F.col("v"), F.col("e"), F.expr(f"o div {width}"), "s")
        got = segmented_total(got, ["k"], ["o"], F.col("v"), F.col("e"), F.expr(f"o div {width}"), "a", after=False)
        assert {r.o: (r.s, r.a) for r in got.collect()} == want
