"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words.  Among all ways to reach the targets,
entropy balancing changes the documents' rates least, measured by relative
entropy against taking everything once.  The solution tilts rates exponentially
with size: ``rate = min(most, exp(tilt * size / scale))``.  A source's tilt is
the root of its convex dual's derivative, found by Newton steps whose sums Spark
adds up over a table of distinct sizes.

Rates become whole copies: every document gets the whole part, and further
copies go out in a fixed random order until the source's target is reached.  Of the
last document in that order only the words still missing count; where the texts
themselves are taken, it goes out whole or not at all, whichever lands nearer the
target.  All choices depend on a row's own values and one row of numbers per source,
so a hot source needs no sorting and reruns agree.

Null texts have no words and are never taken; a null source is a source of its
own, last in order.  Rows that share an id and a size share their fate.  The
driver holds one row per source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.session import stage

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST = 3
STEPS = 16  # thresholds tried in one pass over the documents
PLAN = ("source string, source_size long, target double, tilt double, scale double, "
        "cut double, part_order double, part long")


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def share_out(sizes: dict, weights: Sequence[float] = WEIGHTS, most: float = MOST) -> dict:
    """Target of each source: its weight's share of all words, at most ``most`` times its size.

    What a full source cannot take goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, order, float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total > most * sizes[s]]
        if not full:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: float(most * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        free = [s for s in free if s not in target]
    return target


def _rate(most: float) -> Column:
    """Tilted rate; a tilt beyond the exponential's range means all or nothing."""
    return F.least(F.lit(float(most)), F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("size") / F.col("scale"))))


def _order() -> Column:
    """Place of a document in the order in which further copies go out, from 0 to 1.

    A document whose rate lacks little to the next copy tends to come early.
    """
    u = (F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    return F.when(F.col("more") > 0, u / (u + F.col("more"))).otherwise(F.lit(2.0))


def _rated(sized: DataFrame, plan: DataFrame, most: float) -> DataFrame:
    """Add each document's whole copies and its place in the order for further ones."""
    plan = plan.withColumnRenamed("source", "_source")
    return (sized.join(plan, sized["source"].eqNullSafe(plan["_source"])).drop("_source")
            .withColumn("rate", _rate(most)).withColumn("whole", F.floor("rate"))
            .withColumn("more", F.col("rate") - F.col("whole")).withColumn("order", _order()))


def balance(cells: DataFrame, sizes: dict, target: dict, most: float = MOST, rounds: int = 60) -> dict:
    """Tilt and scale of each source, from ``cells`` (source, size, n) by guarded Newton steps."""
    spark = cells.sparkSession
    scale = {r["source"]: r["scale"] for r in cells.where("size > 0").groupBy("source").agg(
        (F.sum(F.col("n") * F.col("size") * F.col("size").cast("double")) / F.sum(F.col("n") * F.col("size"))).alias("scale"))
        .collect()}
    tilt, low, high = dict.fromkeys(scale, 0.0), dict.fromkeys(scale, -1e5), dict.fromkeys(scale, 1e5)
    # Nothing to solve where every document is taken as often as allowed.
    tilt |= {s: 1e9 for s in scale if target[s] >= most * sizes[s] * (1 - 1e-12)}
    open_ = [s for s in scale if tilt[s] < 1e9]
    for _ in range(rounds):
        if not open_:
            break
        now = spark.createDataFrame([(s, tilt[s], scale[s]) for s in open_], "s string, tilt double, scale double")
        words = F.col("n") * F.col("size") * F.col("rate")
        slope = F.when(F.col("rate") < most, words * F.col("size") / F.col("scale")).otherwise(0.0)
        sums = (cells.join(now, cells["source"].eqNullSafe(now["s"])).withColumn("rate", _rate(most))
                .groupBy("s").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")).collect())
        for s, words, slope in sums:
            if abs(words - target[s]) <= 1e-7 * target[s]:
                open_.remove(s)
                continue
            (low if words < target[s] else high)[s] = tilt[s]
            # Newton on the logarithm, which is nearly straight; halve the bracket where that leaves it.
            step = tilt[s] - math.log(words / target[s]) * words / slope if words > 0 and slope > 0 else math.inf
            tilt[s] = step if low[s] < step < high[s] else (low[s] + high[s]) / 2
    return {s: (tilt[s], scale[s]) for s in scale}


def plan_mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST, whole: bool = False) -> DataFrame:
    """One row per source that fixes what is taken of every document (``doc_id, source, size``).

    With ``whole``, the last document of a source gives all its words or none.
    """
    spark = sized.sparkSession
    cells = stage(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "source-sizes")
    sizes = {r["source"]: r["words"] for r in
             cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("words")).collect()}
    target = share_out(sizes, weights, most)
    solved = balance(cells, sizes, target, most)
    low, high = dict.fromkeys(solved, 0.0), dict.fromkeys(solved, 1.0)

    def table(part: dict) -> DataFrame:
        return spark.createDataFrame(
            [(s, sizes[s], target[s], *solved.get(s, (0.0, 1.0)), low.get(s, 0.0), *part.get(s, (None, 0))) for s in sizes], PLAN)

    if solved:
        docs = stage(_rated(sized, table({}), most).where("size > 0")
                     .select("source", "size", "whole", "order"), "rated")
        base = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum(F.col("whole") * F.col("size"))).collect()}
        for _ in range(8):
            bounds = spark.createDataFrame([(s, low[s], (high[s] - low[s]) / STEPS) for s in solved],
                                           "s string, low double, step double")
            sums = (docs.join(bounds, docs["source"].eqNullSafe(bounds["s"])).groupBy("s").agg(*[
                F.sum(F.when(F.col("order") < F.col("low") + i * F.col("step"), F.col("size")).otherwise(0)).alias(f"w{i}")
                for i in range(STEPS + 1)]).collect())
            for s, *words in sums:
                fits = max(i for i, w in enumerate(words) if i == 0 or base[s] + w <= target[s])
                step = (high[s] - low[s]) / STEPS
                low[s], high[s] = low[s] + fits * step, low[s] + min(fits + 1, STEPS) * step
        cuts = spark.createDataFrame([(s, low[s]) for s in solved], "s string, cut double")
        last = (docs.join(cuts, docs["source"].eqNullSafe(cuts["s"])).groupBy("s").agg(
            F.sum(F.when(F.col("order") < F.col("cut"), F.col("size")).otherwise(0)).alias("words"),
            F.min(F.when((F.col("order") >= F.col("cut")) & (F.col("order") <= 1), F.struct("order", "size"))).alias("next"))
            .collect())
        part = {}
        for s, words, n in last:
            if n and whole:
                part[s] = n["order"], n["size"] if 2 * (target[s] - base[s] - words) >= n["size"] else 0
            elif n:
                part[s] = n["order"], max(0, min(n["size"], round(target[s]) - base[s] - words))
    else:
        part = {}
    return table(part)


def mix(sized: DataFrame, plan: DataFrame, most: float = MOST) -> DataFrame:
    """Add ``copies`` (whole ones), ``part`` (words of one more) and ``taken`` to every document."""
    rated = _rated(sized, plan, most)
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + (F.col("order") < F.col("cut")).cast("long"))
    part = F.when((F.col("order") == F.col("part_order")) & (F.col("size") > 0), F.least("part", "size")).otherwise(0)
    return (rated.withColumn("copies", copies).withColumn("part", part)
            .withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
            .select(*sized.columns, "source_size", "target", "copies", "part", "taken"))


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST) -> DataFrame:
    """The mix itself: whole documents, repeated as often as taken, with their own columns."""
    sized = docs.select("doc_id", "source", word_count().alias("size"), F.struct("*").alias("doc"))
    plan = plan_mix(stage(sized.drop("doc"), "sizes"), weights, most, whole=True)
    copies = F.col("copies") + (F.col("part") > 0).cast("long")
    rows = mix(sized, plan, most).withColumn("copy", F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))
    return rows.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def documents_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of every document of the documents table."""
    sized = stage(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", word_count().alias("size")),
                  "sizes")
    return mix(sized, plan_mix(sized)).select("doc_id", "size", "source_size", "target", "taken", "copies")
