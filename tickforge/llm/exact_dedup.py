"""Exact deduplication by naming blocks.

Texts are cut into blocks of a fixed number of characters.  Sorting all blocks
gives equal blocks one integer name.  Adjacent names are then named in pairs,
again and again, until one name is left for each document.  Two documents share
it exactly when their texts are equal; no hash decides.

Blocks that repeat within a task travel once, so large groups of copies do not
pile up in the sort.  The number of rounds is the logarithm of the longest
text's blocks.

A null text counts as empty.  Of rows that share text and id one stays.  A null
id is smaller than any other.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.session import ship_package, stage

BLOCK = 16_384


def _gather(batches):
    """One row for each distinct block of a batch, with the places where it occurs."""
    for batch in batches:
        if batch.num_rows:
            coded = batch.column("block").dictionary_encode()
            order = pc.sort_indices(coded.indices)
            counts = pc.value_counts(coded.indices.take(order)).field("counts").to_numpy()
            ends = counts.cumsum().tolist()
            places = pa.RecordBatch.from_arrays([c.take(order) for c in batch.drop_columns(["block"]).columns],
                                                names=batch.schema.names[:-1]).to_struct_array()
            yield pa.RecordBatch.from_arrays(
                [coded.dictionary, pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), places)],
                names=["block", "places"])


def _pairs(names: DataFrame) -> DataFrame:
    """Name adjacent pairs; a last name without a partner is paired with nothing (-1)."""
    side = F.col("at") % 2
    pairs = stage(names.groupBy("row", F.floor(F.col("at") / 2).alias("at")).agg(
        F.min("first").alias("first"), F.max(F.when(side == 0, F.col("name"))).alias("a"),
        F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("b")), "name-pairs")
    # Stored first, so the join below can split the rows of a very common pair.
    named = stage(pairs.groupBy("a", "b").agg(F.min("first").alias("name")), "pair-names")
    return pairs.join(named, ["a", "b"]).select("row", "at", "first", "name")


def name_texts(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per document: ``row``, ``doc_id``, ``sha256`` and ``name``, equal for equal texts only."""
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    blocks = F.when(text == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % block), F.lit(0)))
    cut = (docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("sha"), blocks.alias("blocks"))
           .select("doc_id", "sha", F.size("blocks").alias("n"), F.posexplode("blocks").alias("at", "block"))
           .select("doc_id", "sha", "n", "at", F.monotonically_increasing_id().alias("first"), "block"))
    place = f"struct<doc_id: {docs.schema['doc_id'].dataType.simpleString()}, sha: binary, n: int, at: int, first: long>"
    met = cut.mapInArrow(_gather, f"block string, places array<{place}>")
    # A block's name is the smallest number of its places.
    name = F.min(F.array_min(F.transform("places", lambda p: p["first"]))).over(Window.partitionBy("block"))
    names = stage(met.select(name.alias("name"), "places").select("name", F.inline("places"))
                  .withColumn("row", F.col("first") - F.col("at")), "block-names")

    done = names.where("n = 1").select("row", "name")
    longest = names.agg(F.max("n")).first()[0] or 1
    if longest > 1:
        current = names.where("n > 1").select("row", "at", "first", "name")
        for _ in range((longest - 1).bit_length()):
            current = _pairs(current)
        done = done.unionByName(current.select("row", "name"))
    return names.where("at = 0").select("row", "doc_id", F.lower(F.hex("sha")).alias("sha256")).join(done, "row")


def exact_groups(docs: DataFrame) -> DataFrame:
    """For every document the one of its copies that stays: the row with the largest id."""
    named = stage(name_texts(docs), "text-names")
    groups = stage(named.groupBy("name").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                             F.count("*").alias("group_size")), "text-groups")
    return named.join(groups, "name").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("sha256").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    sha: Column = F.sha2(F.coalesce("text", F.lit("")), 256)
    rows = stage(exact_groups(docs).groupBy("doc_id", "text_sha256")
                 .agg(F.max("kept").alias("kept"), F.count("*").alias("n")), "kept-texts")
    gone = rows.where("not kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    left = docs.join(gone, docs["doc_id"].eqNullSafe(F.col("_id")) & (sha == F.col("_sha")), "left_anti")
    repeated = bool(rows.where("kept and n > 1").head(1))
    return left.dropDuplicates(["doc_id", "text"]) if repeated else left


def documents_exact_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts in the documents table."""
    return exact_groups(spark.read.parquet(f"{root}/documents.parquet"))
