"""From raw documents to packed training sequences.

Each stage reads the table that the stage before it wrote and keeps the columns
of ``documents``; the last returns the place of every piece of text in the
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.exact_dedup import drop_copies
from tickforge.llm.language_id import UNDETERMINED, identify
from tickforge.llm.mixing import take_mix
from tickforge.llm.near_dups import drop_near_copies
from tickforge.llm.packing import cut_pieces, pack
from tickforge.session import stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter; label those that have no language yet.

    Where no language could be learned, labels stay as they are.
    """
    named = identify(docs).where(F.col("text").rlike(r"\p{L}"))
    known = F.nullif("lang_pred", F.lit(UNDETERMINED))
    return named.withColumn("lang", F.coalesce("lang", known)).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_copies(docs)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents as often as their source's share asks."""
    return take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut and pack all documents into sequences."""
    return pack(stage(cut_pieces(docs), "pieces"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_of_alike),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
