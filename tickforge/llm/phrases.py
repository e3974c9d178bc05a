"""Phrase collocations from a weighted de Bruijn graph.

Texts are lower-cased (A to Z), cut into pieces at punctuation and line ends, and
pieces into words.  In the graph a node is a run of ``longest - 1`` words and an edge
joins two nodes that overlap in all but one word, so it is a run of ``longest``
words, weighted with its occurrences.  Only edges are counted:

1. Words and pairs of neighbours are counted first, pairs in a fixed number of hash
   buckets.  A phrase can't be frequent if a word or pair in it is rare, so an edge
   ends there as it does at the end of its piece.
2. Edges are counted for a few million characters at a time.  A shorter phrase has the
   flow out of its node: the weights of all edges that begin with it, those cut short by
   the end of a piece included.  Only these flows are shuffled and added up.
3. Where a whole node flows into one longer phrase, the path is unary: the node is
   compacted into that phrase and isn't reported itself.
4. A phrase scores by its weakest cut in two, ``1000 * a * n / (l * r)`` rounded down.

Languages are counted apart; a null language is ``und``.  Null and empty texts have no
words.  Repeated rows count each time.  An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.batches import slices
from tickforge.session import ship_package, stage

LONGEST = 5  # words in an edge
MIN_COUNT = 100
TOP = 2000
UNKNOWN = "und"
# Products of counts can pass 64 bits; decimals of 38 digits hold them.
SCORE = ("cast(1000 * a as decimal(19,0)) * cast(n as decimal(19,0)) "
         "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
BUCKETS = 1 << 25  # hash buckets for frequent words and pairs: one bit each in what every task receives
BITMAP = 1 << 15  # bits in one of Spark's bitmaps


@dataclass
class Places:
    """The words of some texts of one language, in order; each piece ends with a place without a word."""

    lang: str
    words: pa.Array
    at: np.ndarray  # index of the word, -1 at the end of a piece

    def hashes(self) -> np.ndarray:
        seed = crc32(self.lang.encode())
        return np.fromiter((crc32(w, seed) for w in self.words.cast(pa.binary()).to_pylist()), np.int64, len(self.words))


def places(batches) -> Iterator[Places]:
    """Words of ``lang, text`` batches, a few million characters at a time."""
    for batch in batches:
        named = pc.fill_null(batch.column("lang"), UNKNOWN)
        for lang in named.unique().to_pylist():
            for rows in slices(batch.filter(pc.equal(named, lang))):
                text = pc.ascii_lower(pc.fill_null(rows.column("text"), ""))
                text = pc.replace_substring(pc.binary_join_element_wise(text, "\n", ""), "\t", " ")
                tokens = pc.list_flatten(pc.split_pattern(pc.replace_substring_regex(text, "[.,;:!?\n-\r]+", " \n "), " "))
                coded = tokens.filter(pc.not_equal(tokens, "")).dictionary_encode()
                at = coded.indices.to_numpy().astype(np.int64)
                end = pc.index(coded.dictionary, "\n").as_py()
                yield Places(lang, coded.dictionary, np.where(at == end, -1, at))


def pair_buckets(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash buckets of neighbouring words, from the words' hashes."""
    mixed = (first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(39)).astype(np.int64)


def _bits(buckets: DataFrame) -> np.ndarray:
    """One bit for each of ``BUCKETS``, set for those in ``bucket``; 4 MB at most, whatever the input."""
    key = F.col("bucket") + 1
    parts = (buckets.groupBy(F.bitmap_bucket_number(key).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bits")).collect())
    out = np.zeros(BUCKETS // 8, np.uint8)
    for r in parts:
        start = (r["part"] - 1) * BITMAP // 8
        out[start:start + BITMAP // 8] = np.frombuffer(r["bits"], np.uint8)
    return out


def _has(bits: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    return (bits[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1).astype(bool)


def _links(found: Places, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that hold a frequent word before another one, and the hash buckets of these pairs."""
    name = found.hashes()
    often = np.append(_has(frequent, name % BUCKETS), False)[found.at]
    first = np.flatnonzero(often[:-1] & often[1:])
    return first, pair_buckets(name[found.at[first]], name[found.at[first + 1]])


HELD = 500_000
COUNTS = "lang string, phrase string, n long"


def _counts(lang: str, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrases, pa.array(n, pa.int64())], names=["lang", "phrase", "n"])


def merged(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up counts ``n`` of equal keys before they leave a task, as far as ``HELD`` rows allow."""
    held = []
    for batch in counts:
        held.append(batch)
        if sum(b.num_rows for b in held) > HELD:
            held = _added(held)
            if sum(b.num_rows for b in held) > HELD // 2:
                yield from held
                held = []
    yield from _added(held)


def _added(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if not held:
        return []
    table = pa.Table.from_batches(held)
    keys = [c for c in table.column_names if c != "n"]
    return table.group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"]).to_batches()


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, word, n`` for all words of ``docs``."""
    def count(batches):
        for found in places(batches):
            n = np.bincount(found.at[found.at >= 0], minlength=len(found.words))
            some = np.flatnonzero(n)
            yield _counts(found.lang, found.words.take(pa.array(some)), n[some])

    return docs.mapInArrow(lambda batches: merged(count(batches)), COUNTS).groupBy("lang", F.col("phrase").alias("word")).agg(F.sum("n").alias("n"))


def edges(found: Places, linked: np.ndarray, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The different edges of some places: where one begins, how often it occurs, and for each length the name of its first words.

    ``linked`` are the places whose word belongs together with the next one.  An edge goes
    on to ``longest`` words or the last linked one; beyond that its names are -1.
    """
    more = np.zeros(len(found.at) + longest, bool)
    more[linked] = True
    name, goes_on, names = found.at[linked], np.ones(len(linked), bool), []
    for i in range(1, longest):
        goes_on = goes_on & more[linked + i - 1]
        word = np.where(goes_on, found.at[np.minimum(linked + i, len(found.at) - 1)], -1)
        name = np.unique(name * (len(found.words) + 1) + word + 1, return_inverse=True)[1]
        names.append(np.where(goes_on, name, -1))
    _, one, n = np.unique(name, return_index=True, return_counts=True)
    return linked[one], n, [x[one] for x in names]


def node_flow(found: Places, linked: np.ndarray, longest: int = LONGEST) -> Iterator[pa.RecordBatch]:
    """``lang, phrase, n`` for phrases of two words or more: the weights of all edges that begin with them."""
    start, n, names = edges(found, linked, longest)
    for size, name in enumerate(names, 2):
        some = name >= 0
        _, one, node = np.unique(name[some], return_index=True, return_inverse=True)
        at = start[some][one]
        words = [found.words.take(pa.array(found.at[at + i])) for i in range(size)]
        yield _counts(found.lang, pc.binary_join_element_wise(*words, " "), np.bincount(node, n[some], len(at)).astype(np.int64))


def compacted(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that always occur inside one longer phrase."""
    words = F.split("phrase", " ")
    inner = F.array(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1))
    inside = (phrases.where(F.size(words) > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .withColumn("phrase", F.array_join("phrase", " ")))
    return phrases.join(inside, ["lang", "phrase", "a"], "left_anti")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``lang, text``) by score.

    Returns ``lang, rank, phrase, a, l, r, n, score``: occurrences of the phrase, of the
    two parts of its weakest cut, and of all words.  Ties go to frequent phrases, then
    by the order of their bytes.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    words = stage(count_words(docs), "words")
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    often = stage(words.where(F.col("n") >= min_count), "frequent-words")
    # The same hash as in Places.hashes: crc32 goes on over both strings.
    frequent = _bits(often.select((F.crc32(F.concat("lang", "word")) % BUCKETS).alias("bucket")))

    def pairs(batches):
        for found in places(batches):
            _, bucket = _links(found, frequent)
            bucket, n = np.unique(bucket, return_counts=True)
            yield pa.RecordBatch.from_pydict({"bucket": bucket, "n": n})

    bonds = _bits(docs.mapInArrow(lambda batches: merged(pairs(batches)), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
                  .where(F.col("n") >= min_count))

    def flow(batches):
        for found in places(batches):
            first, bucket = _links(found, frequent)
            yield from node_flow(found, first[_has(bonds, bucket)], longest)

    found = stage(docs.mapInArrow(lambda batches: merged(flow(batches)), COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
                  .where(F.col("a") >= min_count), "phrases")

    counts = often.select("lang", F.col("word").alias("part"), F.col("n").alias("f")).unionByName(
        found.select("lang", F.col("phrase").alias("part"), F.col("a").alias("f")))
    parts = F.split("phrase", " ")
    cut = lambda start, size: F.array_join(F.slice(parts, start, size), " ")
    cuts = (compacted(found).select("*", F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", cut(F.lit(1), F.col("k")).alias("left"), cut(F.col("k") + 1, F.size(parts)).alias("right")))
    of = lambda side, name: counts.select("lang", F.col("part").alias(side), F.col("f").alias(name))
    scored = (cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
              .join(total, "lang").withColumn("score", F.expr(SCORE))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def documents_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
