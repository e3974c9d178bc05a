"""Language identification with segmentation-marginalised unigram models.

Every language has a probability for each piece of one fixed public
vocabulary.  A word can be cut into pieces in many ways; its probability is the
sum over all of them, found by a forward pass over the word.  A text's language
is the one under which its words are most probable.

Piece probabilities are learned by expectation-maximisation: each round spreads
every training word over its segmentations in proportion to their probability
and counts the pieces.  The words are counted and spread by Spark tasks; the
driver only holds one number per piece and language.

Defined results: a text that is null or has no letter gets ``und`` and score 0;
so does every text when there is no labelled row to learn from.  Ties go to the
label that sorts first.  Other columns of the input are left alone.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.batches import slices
from tickforge.session import ship_package, small_batches, stage

UNDETERMINED = "und"
START = "▁"  # marks the start of a word in the vocabulary
SEGMENT = 24  # longer words are scored as separate runs of this many letters
UNKNOWN = 1e-7  # probability of a letter that the vocabulary lacks
BASE = 0x9E3779B97F4A7C15  # of the rolling hash that looks pieces up


def vocabulary(path: str, longest: int = 7) -> list[str]:
    """Lower-case letter pieces of a SentencePiece model, at most ``longest`` characters each."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces
                  if 0 < len(p) <= longest and (p.removeprefix(START) or "a").isalpha())


def letters(words: pa.Array) -> np.ndarray:
    """Code points of equally wide, zero-padded words."""
    fixed = np.array(words.to_pylist(), dtype=np.str_)
    return fixed.view(np.uint32).reshape(len(fixed), -1)


class Lattice:
    """All ways to cut words into pieces, walked for many words at once."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces)
        self.longest = max(map(len, pieces))
        keys = np.array([self._key(p) for p in pieces], dtype=np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for c in piece:
            key = (key * BASE + ord(c)) % (1 << 64)
        return key

    def edges(self, codes: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """For (start, length): each word's piece there; ``size`` if none, ``size + 1`` for an unknown letter."""
        n, width = codes.shape
        prefix = np.zeros((width + 1, n), dtype=np.uint64)
        for i in range(width):
            prefix[i + 1] = prefix[i] * np.uint64(BASE) + codes[:, i]
        out = {}
        for k in range(1, min(self.longest, width) + 1):
            power = np.uint64(pow(BASE, k, 1 << 64))
            for i in range(width - k + 1):
                key = prefix[i + k] - prefix[i] * power
                at = np.minimum(np.searchsorted(self.keys, key), self.size - 1)
                out[i, k] = np.where(self.keys[at] == key, self.order[at], self.size + (k == 1))
        return out

    def forward(self, edges: dict, width: int, prob) -> list[np.ndarray]:
        """Summed probability of all segmentations of each word's first i letters, for every i."""
        ahead = [np.ones_like(prob(edges[0, 1]))]
        for i in range(1, width + 1):
            ahead.append(sum(ahead[i - k] * prob(edges[i - k, k]) for k in range(1, min(self.longest, i) + 1)))
        return ahead


def _runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case letter runs of each text with a start mark, cut to ``SEGMENT``, and their text's index."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}]+", " ")
    # RE2 repeats a bounded class; the space ends each run, so a run never spans two words.
    plain = pc.replace_substring_regex(plain, r"(\p{L}{%d})" % SEGMENT, r"\1 ")
    lists = pc.split_pattern(plain, " ")
    flat, row = pc.list_flatten(lists), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(full), row.filter(full).to_numpy()


def _by_length(words: pa.Array, block: int = 4_000):
    """Blocks of word indices with equal length, with their code points."""
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    order = np.argsort(length, kind="stable")
    cuts = np.flatnonzero(np.diff(length[order])) + 1
    for same in np.split(order, cuts):
        for i in range(0, len(same), block):
            at = same[i:i + block]
            if len(at):
                marked = pc.binary_join_element_wise(START, words.take(pa.array(at)), "")
                yield at, letters(marked)


def _score_words(words: pa.Array, lattice: Lattice, table: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language."""
    out = np.empty((len(words), table.shape[1]))
    for at, codes in _by_length(words):
        ahead = lattice.forward(lattice.edges(codes), codes.shape[1], lambda piece: table[piece])
        out[at] = np.log(np.maximum(ahead[-1], 1e-300))
    return out


def _spread(words: pa.Array, count: np.ndarray, lang: np.ndarray, lattice: Lattice, table: np.ndarray) -> np.ndarray:
    """Expected number of uses of each piece in each language."""
    total = np.zeros(table.size)
    langs = table.shape[1]
    for at, codes in _by_length(words):
        which, width = lang[at], codes.shape[1]
        edges = lattice.edges(codes)
        prob = lambda piece, which=which: table[piece, which]
        ahead = lattice.forward(edges, width, prob)
        behind = [None] * width + [count[at] / np.maximum(ahead[-1], 1e-300)]
        for i in range(width - 1, -1, -1):
            steps = [(k, prob(edges[i, k]) * behind[i + k]) for k in range(1, min(lattice.longest, width - i) + 1)]
            behind[i] = sum(s for _, s in steps)
            for k, s in steps:
                total += np.bincount(edges[i, k] * langs + which, weights=ahead[i] * s, minlength=total.size)
    return total.reshape(table.shape)


def fit(labelled: DataFrame, pieces: list[str], docs_per_language: int = 2000, rounds: int = 4) -> dict:
    """Learn piece probabilities from rows with ``text`` and ``lang``.

    The classifier is fitted on a bounded sample: about ``docs_per_language``
    rows of each language, chosen by a hash of the text, so reruns agree.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    langs = sorted(sizes)
    lattice = Lattice(pieces)
    if not langs:
        return {"langs": [], "pieces": pieces, "table": np.zeros((len(pieces) + 2, 0))}
    share = F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, min(1.0, docs_per_language / v))])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count_words(batches):
        for batch in batches:
            for part in slices(batch):
                words, row = _runs(part.column("text"))
                if len(words):
                    lang = part.column("lang").take(pa.array(row))
                    t = pa.table({"lang": lang, "word": words}).group_by(["lang", "word"]).aggregate([([], "count_all")])
                    yield from t.select(["lang", "word", "count_all"]).rename_columns(["lang", "word", "n"]).to_batches()

    words = stage(labelled.where(chosen).mapInArrow(count_words, "lang string, word string, n long")
                  .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")

    table = np.full((len(pieces) + 2, len(langs)), 1.0 / len(pieces))
    table[-2], table[-1] = 0.0, UNKNOWN
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((langs, lattice, table))

        def spread(batches, shared=shared):
            langs, lattice, table = shared.value
            total = np.zeros(table.shape)
            for batch in batches:
                lang = pc.index_in(batch.column("lang"), pa.array(langs)).to_numpy(zero_copy_only=False)
                total += _spread(batch.column("word"), batch.column("n").to_numpy(zero_copy_only=False).astype(float),
                                 lang, lattice, table)
            piece, which = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"piece": piece, "lang": which, "n": total[piece, which]})

        counts = (words.mapInArrow(spread, "piece long, lang long, n double")
                  .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas())
        seen = np.zeros(table.shape)
        seen[counts["piece"].to_numpy(dtype=int), counts["lang"].to_numpy(dtype=int)] = counts["n"]
        seen = seen[:-2] + 0.1
        table[:-2] = seen / seen.sum(axis=0)
    return {"langs": langs, "pieces": pieces, "table": table}


def predict(docs: DataFrame, model: dict, keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the label's posterior probability) to rows with ``text``.

    Without ``keep_text`` the text is not carried on.  Columns of these names in the input are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    small_batches(spark)
    docs = docs.drop("lang_pred", "score")
    shared = spark.sparkContext.broadcast((model["langs"], Lattice(model["pieces"]), model["table"]))

    def score(batches):
        langs, lattice, table = shared.value
        for batch in batches:
            for part in slices(batch):
                words, row = _runs(part.column("text"))
                best = np.full(part.num_rows, len(langs))
                sure = np.zeros(part.num_rows)
                if len(words) and langs:
                    coded = words.dictionary_encode()
                    each, at = _score_words(coded.dictionary, lattice, table), coded.indices.to_numpy()
                    total = np.stack([np.bincount(row, weights=each[at, i], minlength=part.num_rows)
                                      for i in range(len(langs))], axis=1)
                    odds = np.exp(total - total.max(axis=1, keepdims=True))
                    known = np.bincount(row, minlength=part.num_rows) > 0
                    best[known] = odds.argmax(axis=1)[known]
                    sure[known] = (odds.max(axis=1) / odds.sum(axis=1))[known]
                labels = pa.array([*langs, UNDETERMINED], pa.string()).take(pa.array(best))
                rest = part if keep_text else part.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*rest.columns, labels, pa.array(sure)], names=schema.names)

    kept = [f for f in docs.schema.fields if keep_text or f.name != "text"]
    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(score, schema)


def held_out() -> Column:
    """Rows kept from training: a fifth of all documents, chosen by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def identify(docs: DataFrame, vocabulary_path: str | None = None, keep_text: bool = True) -> DataFrame:
    """Learn from the labelled documents that are not held out, then label every document."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return predict(docs, fit(docs.where(~held_out()), vocabulary(path)), keep_text)


def documents_language(spark: SparkSession, root: str) -> DataFrame:
    """Language and its probability for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    named = identify(docs, keep_text=False)
    return named.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
