"""Quality rules with robust limits for each language and source.

A text fails the fixed rules if it has fewer than 20 words, or if more than 30 % of its
words lie in passages of eight words that it holds twice.  All other texts are judged
against the bulk of their group, which is the texts of the same language and source:

1. Four shares that grow or shrink with bad text are transformed so that ordinary texts
   scatter evenly: word length, symbols, repeated lines and repeated words.
2. The minimum covariance determinant finds the half of a group that lies closest
   together.  From two starts around the medians, each round measures all texts against
   the current centre and scatter, and takes both anew from the nearest half.  The start
   that ends with the smaller determinant counts.
3. A last round takes in all texts that fit this half.  Texts whose Mahalanobis distance
   from the result is beyond ``FAR`` are rejected.

A round sorts texts into narrow bins of distance and adds up moments for each bin, so it
needs one small aggregation and never gathers a group.  Texts in the bin that holds the
middle one all count.  Scatters have a least width (``LEAST``), as most texts have no
symbol or repeated line at all.

Groups of fewer than ``SMALL`` texts are judged together with the small groups of their
language, and what is then still small together across languages; fewer texts than
that have no bulk to compare with, and are kept.  A null text has no words; null languages and
sources are groups like others.  Repeated rows count each time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.batches import slices, words_of
from tickforge.session import ship_package, stage

MIN_WORDS = 20
MAX_REPEATED = 30  # percent of words
PASSAGE = 8  # words
SYMBOLS = "[#*$%&|<>]"

FEATURES = 4
LEAST = (0.1, 0.05, 0.15, 0.1)  # standard deviations that every group has at least
FAR = 25.0  # squared distance; 0.005 % of normally distributed texts lie beyond
FITS = 11.14  # squared distance that 97.5 % of normally distributed texts keep within
# Half of all normally distributed texts lie within MIDDLE; their scatter is smaller by SHRUNK.
MIDDLE = 3.3567
SHRUNK = (1 - math.exp(-MIDDLE / 2) * (1 + MIDDLE / 2 + MIDDLE**2 / 8)) / 0.5
ROUNDS = 5
SMALL = 50
SPREAD = 32  # a group's texts are joined in so many parts
BINS = 16  # for each doubling of the distance
STATS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def repeated_words(words: pa.Array, row: np.ndarray, rows: int, passage: int = PASSAGE) -> np.ndarray:
    """For each text, the words in passages that the text holds more than once."""
    if len(words) < passage:
        return np.zeros(rows, np.int64)
    # Equal runs of words get equal names; two runs give one of the double length.
    name, size = words.dictionary_encode().indices.to_numpy().astype(np.int64), 1
    while size < passage:
        more = min(size, passage - size)
        name = np.unique(name[:-more] * (name.max() + 1) + name[more:], return_inverse=True)[1]
        size += more
    start = np.flatnonzero(row[:len(name)] == row[passage - 1:])
    _, which, count = np.unique(name[start] * rows + row[start], return_inverse=True, return_counts=True)
    start = start[count[which] > 1]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + passage, -1)
    return np.bincount(row[np.cumsum(cover)[:-1] > 0], minlength=rows)


def text_stats(texts: pa.Array) -> list[np.ndarray]:
    """The counts named in ``STATS`` for each text."""
    rows = len(texts)
    words, row = words_of(texts)
    per_text = lambda at, by=None: np.bincount(at, by, rows).astype(np.int64)
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines, line_row = pc.list_flatten(split), pc.list_parent_indices(split)
    full = pc.match_substring_regex(lines, "[^ \t-\r]")
    line_row = line_row.filter(full).to_numpy()
    name = lines.filter(full).dictionary_encode().indices.to_numpy().astype(np.int64)
    distinct = np.unique(name * rows + line_row) % rows
    return [per_text(row), per_text(row, pc.utf8_length(words).to_numpy()),
            pc.count_substring_regex(pc.fill_null(texts, ""), SYMBOLS).to_numpy().astype(np.int64),
            per_text(line_row), per_text(line_row) - per_text(distinct), repeated_words(words, row, rows)]


def _features() -> list[Column]:
    """Word length, symbols, repeated lines and repeated words; short texts are drawn to ordinary values."""
    c = F.col
    return [F.log((c("word_chars") + 250) / (c("n_words") + 50)), F.sqrt(c("n_symbols") / c("word_chars")),
            c("n_dup_lines") / (c("n_lines") + 5), c("n_repeat_words") / c("n_words")]


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with ``STATS``, ``base_failed`` and the transformed ``x0 .. x3`` in place of the text."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "lang", "source", "text")

    def run(batches):
        for batch in batches:
            for rows in slices(batch):
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], *map(pa.array, text_stats(rows.column("text")))],
                                                 names=[*rows.schema.names[:3], *STATS])

    head = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema.fields[:3])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    found = docs.mapInArrow(run, f"{head}, {', '.join(f'{s} long' for s in STATS)}").withColumn("base_failed", failed)
    # The same text for equal pairs of language and source, nulls included.
    key = F.to_json(F.struct(F.lit(0), "lang", "source"))
    return found.select("*", *[F.when(~F.col("base_failed"), x).alias(f"x{i}") for i, x in enumerate(_features())],
                        key.alias("key"), F.pmod(F.xxhash64("doc_id", "word_chars"), F.lit(SPREAD)).alias("part"))


def grouping(texts: DataFrame) -> DataFrame:
    """``key, group`` for the languages and sources of ``texts``; groups that stay small are left out."""
    sizes = texts.groupBy("key", "lang").agg(F.count("*").alias("n"))
    total = lambda *by: F.sum("n").over(Window.partitionBy(*by))
    sizes = sizes.withColumn("level", F.when(F.col("n") >= SMALL, F.col("key")))
    sizes = sizes.withColumn("n", total("lang", "level")).withColumn("level", F.when(
        F.col("level").isNull() & (F.col("n") >= SMALL), F.to_json(F.struct("lang"))).otherwise(F.col("level")))
    sizes = sizes.withColumn("n", total("level"))
    return sizes.where(F.col("level").isNotNull() | (F.col("n") >= SMALL)).select("key", F.coalesce("level", F.lit("")).alias("group"))


def _joined(texts: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Each text with its group's row.  The texts of a large group meet it in many parts."""
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long")))
    return texts.join(groups.withColumn("part", parts), ["key", "part"], how)


def _distance() -> Column:
    """Squared length of the whitened difference from the centre; ``root`` holds the matrix row by row."""
    x = [F.col(f"x{i}") - F.col("centre")[i] for i in range(FEATURES)]
    total = F.lit(0.0)
    for i in range(FEATURES):
        y = sum((F.col("root")[i * FEATURES + j] * x[j] for j in range(i + 1)), F.lit(0.0))
        total = total + y * y
    return total


PAIRS = [(i, j) for i in range(FEATURES) for j in range(i + 1)]
FIT = "group string, start int, centre array<double>, root array<double>, size double"


def _scatter(rows: DataFrame, shrunk: float) -> DataFrame:
    """Centre and scatter (``FIT``) of each group from its moments; ``size`` is the logarithm of the determinant."""
    def solve(batches):
        for batch in batches:
            column = lambda c: batch.column(c).to_numpy(zero_copy_only=False)
            n = column("n").astype(float)
            centre = np.stack([column(f"s{i}") / n for i in range(FEATURES)], axis=1)
            wide = np.zeros((len(n), FEATURES, FEATURES))
            for i, j in PAIRS:
                wide[:, i, j] = wide[:, j, i] = (column(f"s{i}{j}") / n - centre[:, i] * centre[:, j]) / shrunk
            wide += np.diag(np.square(LEAST))
            root = np.linalg.inv(np.linalg.cholesky(wide))
            lists = lambda m: pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * m[0].size if len(n) else [0], pa.int32()), pa.array(m.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column("group"), batch.column("start"), lists(centre), lists(root),
                                              pa.array(np.linalg.slogdet(wide)[1])], names=["group", "start", "centre", "root", "size"])

    return rows.mapInArrow(solve, FIT)


def _moments() -> list[Column]:
    x = lambda i: F.col(f"x{i}")
    return [F.count("*").alias("n"), *[F.sum(x(i)).alias(f"s{i}") for i in range(FEATURES)],
            *[F.sum(x(i) * x(j)).alias(f"s{i}{j}") for i, j in PAIRS]]


def _medians(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """``group, centre``: the median of each statistic, to a 512th."""
    value = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.round(F.col(f"x{i}") * 512).alias("x")) for i in range(FEATURES)]))
    counts = _joined(texts, groups).select("group", value.alias("v")).groupBy("group", "v.i", "v.x").agg(F.count("*").alias("n"))
    by = Window.partitionBy("group", "i")
    middle = counts.withColumn("below", F.sum("n").over(by.orderBy("x"))).withColumn("all", F.sum("n").over(by))
    return (middle.where(2 * F.col("below") >= F.col("all")).groupBy("group", "i").agg((F.min("x") / 512).alias("x"))
            .groupBy("group").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "x"))), lambda v: v["x"]).alias("centre")))


def _nearest(texts: DataFrame, groups: DataFrame, fits: DataFrame, within: float | None = None) -> DataFrame:
    """Moments of the nearest half of each group, or of its texts ``within`` a squared distance."""
    near = F.floor(F.log2(F.greatest(_distance(), F.lit(1e-6))) * BINS)
    bins = _joined(texts, groups.join(fits, "group")).groupBy("group", "start", near.alias("bin")).agg(*_moments())
    by = Window.partitionBy("group", "start")
    if within is None:
        bins = bins.withColumn("before", F.sum("n").over(by.orderBy("bin")) - F.col("n")).withColumn("all", F.sum("n").over(by))
        bins = bins.where(2 * F.col("before") < F.col("all"))
    else:
        bins = bins.where(F.col("bin") < math.floor(math.log2(within) * BINS))
    names = ["n", *[f"s{i}" for i in range(FEATURES)], *[f"s{i}{j}" for i, j in PAIRS]]
    return bins.groupBy("group", "start").agg(*[F.sum(c).alias(c) for c in names])


def bulk(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Centre and scatter (``FIT``) of the bulk of every group of measured ``texts``."""
    medians = _medians(texts, groups)
    # One start measures all statistics by their least widths, the other by the scatter of directions from the medians.
    ball = F.array(*[F.lit(1 / LEAST[i] if i == j else 0.0) for i in range(FEATURES) for j in range(FEATURES)])
    fits = stage(medians.select("group", F.lit(0).alias("start"), "centre", ball.alias("root"), F.lit(0.0).alias("size")), "starts")
    around = _joined(texts, groups.join(fits, "group")).withColumn("far", F.sqrt(_distance() + 1))
    signs = [((F.col(f"x{i}") - F.col("centre")[i]) / F.col("far")).alias(f"x{i}") for i in range(FEATURES)]
    signs = _scatter(around.select("group", F.lit(1).alias("start"), *signs).groupBy("group", "start").agg(*_moments()), 1.0)
    fits = stage(fits.unionByName(signs.drop("centre").join(medians, "group").select(*fits.columns)), "starts")
    for _ in range(ROUNDS):
        fits = stage(_scatter(_nearest(texts, groups, fits), SHRUNK), "bulks")
    best = fits.groupBy("group").agg(F.min_by(F.struct("start", "centre", "root", "size"), F.struct("size", "start")).alias("fit"))
    return stage(_scatter(_nearest(texts, groups, best.select("group", "fit.*"), FITS), 1.0), "bulks")


def judge(docs: DataFrame, far: float = FAR) -> DataFrame:
    """``doc_id``, the counts in ``STATS``, ``base_failed``, ``distance`` (squared; null without a bulk) and ``kept`` for each row of ``docs``.

    Needs the columns ``doc_id, lang, source, text``; others are ignored.
    """
    texts = stage(measure(docs), "text-stats")
    passed = texts.where(~F.col("base_failed"))
    groups = stage(grouping(passed), "groups")
    found = groups.join(bulk(passed, groups), "group").drop("group", "start", "size")
    judged = _joined(texts, found, "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= far, F.lit(True))
    return judged.select("doc_id", *STATS, "base_failed", "distance", kept.alias("kept"))


def documents_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the verdict for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
