import math
import os
import random

from pyspark.sql import functions as F

from tickforge.llm import vector_search
from tickforge.llm.vector_search import embeddings_top_products, top_products


def plain(rows, asks, k=10):
    """Compare every query with every vector."""
    rows = list({(i, tuple(v)) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)})
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    out = []
    for i, q in rows:
        if asks(i):
            scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in rows if j != i)
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scored[:k])]
    return sorted(out)


def test_like_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PAGE", 60)
    monkeypatch.setattr(vector_search, "BLOCK", 7)
    monkeypatch.setattr(vector_search, "ROUTES", 9)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 5, 1) for _ in range(6)]) for i in range(600)]
    rows += [(i, [1.0, 2.0, 3.0, 0.5, 0.5, 0.25]) for i in range(1000, 1300)]  # many ties
    rows += [(2000, None), (2010, [1.0, None, 1.0]), (2020, [float("nan")] * 6), (2030, [float("inf")] * 6), (None, [1.0] * 6), rows[10],
             (2040, [5.0, -1.0]), (2050, []), (2060, [0.0] * 6)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, page int").repartition(3)
    kept = [(r["vec_id"], r["embedding"]) for r in vectors.collect()]
    got = sorted(tuple(r) for r in top_products(vectors, F.col("vec_id") % 10 == 0).collect())
    assert got == plain(kept, lambda i: i % 10 == 0)


def test_few_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (5, [2.0])], "vec_id long, embedding array<float>")
    ask = F.col("vec_id") == 0
    assert [tuple(r) for r in top_products(vectors, ask).collect()] == [(0, 1, 5, 2 * 1024 * 1024)]
    assert top_products(vectors.limit(0), ask).count() == 0 == top_products(vectors.where("vec_id = 0"), ask).count()


def test_embeddings_table(spark, medium):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(os.path.join(medium, "embeddings.parquet")).collect()]
    assert sorted(tuple(r) for r in embeddings_top_products(spark, medium).collect()) == plain(rows, lambda i: i % 100 == 0)
