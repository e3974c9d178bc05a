import os

from pyspark.sql import functions as F

from tickforge.llm.language_id import Lattice, documents_language, fit, identify, letters, predict

import numpy as np
import pyarrow as pa


def segmentations(word, prob):
    """Sum over all ways to cut a word, one by one."""
    if not word:
        return 1.0
    return sum(prob.get(word[:k], 0) * segmentations(word[k:], prob) for k in range(1, len(word) + 1))


def test_forward_pass_sums_every_segmentation():
    pieces = ["a", "b", "ab", "ba", "aba", "c"]
    prob = dict(zip(pieces, [.1, .2, .3, .15, .2, .05]))
    table = np.array([*prob.values(), 0, 1e-7])[:, None]
    lattice = Lattice(pieces)
    for word in ["a", "abab", "ababa", "cabba"]:
        codes = letters(pa.array([word]))
        ahead = lattice.forward(lattice.edges(codes), len(word), lambda p: table[p])
        assert np.isclose(ahead[-1][0, 0], segmentations(word, prob))


def test_held_out_accuracy(spark, medium):
    true = spark.read.parquet(os.path.join(medium, "documents.parquet")).select("doc_id", "lang")
    rows = documents_language(spark, medium).join(true, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 100
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "fr"), (4, "", None),
            (5, "12 34 !?", "en"), (6, "the dog " * 50_000, None), (7, "x" * 100_000, None), (1, "the cat and the dog", "en"),
            (None, "le chien", None)]
    docs = spark.createDataFrame([(*r, "keep") for r in rows], "doc_id long, text string, lang string, score string")
    pieces = [*"abcdefghijklmnopqrstuvwxyz", "▁the", "▁le", "▁"]
    model = fit(docs.drop("score"), pieces)
    got = {r["doc_id"]: r for r in predict(docs, model).collect()}
    assert {k: r["lang_pred"] for k, r in got.items() if k != 7} == \
        {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und", 6: "en", None: "fr"}
    assert got[3]["score"] == 0 and got[7]["lang_pred"] in ("en", "fr")
    assert predict(docs, model).count() == len(rows)
    assert predict(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify(docs).select("lang_pred", F.col("score")).collect() == [("und", 0.0)]
