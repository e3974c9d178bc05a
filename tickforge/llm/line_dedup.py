"""Removal of lines that many sites share.

A line is boilerplate when it occurs on at least ``min_sites`` sites.  The spread
of every line is estimated with HyperLogLog sketches, which merge before the
shuffle, so a line that is everywhere costs one small sketch per task.  Lines
whose estimate is close to the limit are counted exactly.

Lines are compared without white space at their ends; blank lines always stay.
A null site is a site of its own.  Null texts stay null.  Rows that share id and
text are treated alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.session import stage

MIN_SITES = 10
SKETCH = 8  # logarithm of the sketch's registers; a standard error of 6.5 %
NEAR = 0.25  # estimates this close to the limit are checked


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines (``line``, compared as they are) on at least ``min_sites`` values of ``site``."""
    sketches = stage(lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH)).alias("sites"))
                     .select("line", F.hll_sketch_estimate("sites").alias("sites"))
                     .where(F.col("sites") >= min_sites * (1 - NEAR)), "line-sites")
    near = sketches.where(F.col("sites") < min_sites * (1 + NEAR)).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("sites"))
             .where(F.col("sites") >= min_sites))
    return sketches.where(F.col("sites") >= min_sites * (1 + NEAR)).select("line").unionByName(exact.select("line"))


def drop_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Remove boilerplate from ``text``; adds ``lines_removed``, the numbers of the removed lines from 0."""
    # Two hashes stand for a line; together they tell apart any lines a corpus can hold.
    key = lambda line: F.struct(F.xxhash64(line), F.xxhash64(F.lit(1), line))
    text_key = F.xxhash64("text")
    lines = (docs.select(F.col("doc_id").alias("id"), text_key.alias("key"),
                         F.coalesce(F.col(site).cast("string"), F.lit("\0")).alias("site"),
                         F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .withColumn("line", F.trim(F.regexp_replace("line", r"[\t\r]", " "))).where("line != ''")
             .withColumn("line", key(F.col("line"))))
    lines = stage(lines, "lines")
    shared = stage(spread_lines(lines.select("line", "site"), min_sites), "shared-lines")
    removed = lines.join(shared, "line", "left_semi").groupBy("id", "key").agg(F.collect_set("at").alias("at"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id"), "text", text_key.alias("text_key"))
    rows = rows.join(removed, rows["doc_id"].eqNullSafe(removed["id"]) & (rows["text_key"] == removed["key"]), "left")
    kept = F.array_join(F.transform(F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("i"), line.alias("line"))), lambda x: ~F.array_contains("at", x["i"])), lambda x: x["line"]), "\n")
    text = F.when(F.col("at").isNull(), F.col("text")).otherwise(kept)
    gone = F.array_sort(F.coalesce("at", F.array().cast("array<int>")))
    return rows.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "lines_removed"],
                       gone.alias("lines_removed"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return drop_shared_lines(docs).select("doc_id", "text", F.size("lines_removed").alias("n_removed"), "lines_removed")
