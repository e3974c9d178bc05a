import math
import os
import random

import numpy as np

from tickforge.llm import whitening
from tickforge.llm.whitening import eigen, embeddings_whitened, fit, identity_error, products, whiten


def plain(rows):
    """All vectors at once in NumPy, with LAPACK's double-precision solver."""
    rows = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    dim = max(len(v) for _, v in rows)
    x = [[math.floor(1024 * c) + 100000 for c in [*v, *[0.0] * (dim - len(v))]] for _, v in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    far = [sum((n * a - s) ** 2 for a, s in zip(r, sums)) for r in x]
    y = np.array(x, float) - np.array(sums) / n
    values, vectors = np.linalg.eigh(y.T @ y / n)
    return [i for i, _ in rows], far, y, values[::-1], vectors[:, ::-1]


def compare(result, rows, components):
    ids, far, y, values, vectors = plain(rows)
    got = sorted((r["component"], r["deviation"], r["vec_id"], r["whitened"]) for r in result)
    assert len(got) == len(ids) * components
    for k in range(components):
        some = [r for r in got if r[0] == k + 1]
        want = sorted(zip(far, ids, (y @ vectors[:, k] / math.sqrt(values[k])).tolist()))
        assert [r[1:3] for r in some] == [w[:2] for w in want]
        a, b = np.array([r[3] for r in some]), np.array([w[2] for w in want])
        assert min(np.abs(a - b).max(), np.abs(a + b).max()) < 1e-8
    explained = {r["component"]: r["explained"] for r in result}
    assert np.allclose([explained[k + 1] for k in range(components)], values[:components] / values.sum(), rtol=1e-9)
    assert {r["n"] for r in result} == {len(ids)}
    assert max(r["identity_error"] for r in result) < 1e-9


def test_embeddings_table(spark, medium):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(os.path.join(medium, "embeddings.parquet")).collect()]
    compare(embeddings_whitened(spark, medium).collect(), rows, 8)


def test_odd_rows(spark, scratch):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(3, 1 + k) for k in range(5)]) for i in range(200)] + [(7, [1.0] * 5)] * 100
    rows += [(400, [9.0, 1.0, 1.0]), (300, []), (301, None), (302, [1.0, None]), (303, [math.nan] * 5), (304, [math.inf])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, deviation string").repartition(4)
    table.write.parquet(f"{scratch}/embeddings.parquet")
    result = embeddings_whitened(spark, scratch).collect()
    compare(result, rows, 5)
    assert {r["n"] for r in result} == {302}


def test_few_or_equal_rows(spark, scratch):
    for name, rows in {"none": [], "one": [(1, [2.0])], "same": [(i, [1.0, 2.0]) for i in range(9)], "empty": [(1, [])]}.items():
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/{name}/embeddings.parquet")
        assert embeddings_whitened(spark, f"{scratch}/{name}").collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], "vec_id long, embedding array<float>")
    fitted = fit(line)
    assert len(fitted.values) == 1 and identity_error(line, fitted) < 1e-9


def test_clustered_eigenvalues():
    """Values that single precision can't tell apart, with known vectors."""
    rng = np.random.default_rng(2)
    x = np.linalg.qr(rng.normal(size=(24, 24)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal beyond double precision
        x = x + x @ (np.eye(24, dtype=np.longdouble) - x.T @ x) / 2
    values = np.array([5 + k * 1e-9 for k in range(6)] + [3.0] * 4 + [2 + k * 1e-5 for k in range(8)] + [1e-6, 0.1, 0.2, 0.3, 0.4, 0.5], np.longdouble)
    got, vectors = eigen((x * values) @ x.T)
    order = np.argsort(-values)
    assert np.abs(got - values[order]).max() < 1e-15
    assert np.abs(vectors.T @ vectors - np.eye(24)).max() < 1e-16
    single = np.flatnonzero(values[order] != 3)
    same = np.abs(np.einsum("ij,ij->j", vectors[:, single], x[:, order][:, single]))
    assert np.abs(same - 1).max() < 1e-12


def test_products_are_exact():
    rng = random.Random(3)
    x = np.array([[rng.randrange(-2**32, 2**32) for _ in range(3)] for _ in range(50)])
    want = [[sum(int(r[i]) * int(r[j]) for r in x) for j in range(3)] for i in range(3)]
    assert products(x).tolist() == want


def test_large_components(spark):
    """Distances beyond 64 bits are null; the rest stays exact."""
    rows = [(i, [float(i)]) for i in range(50)] + [(99, [2e6])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["deviation"] for r in whiten(vectors, fit(vectors)).collect()}
    x = {i: math.floor(1024 * v[0]) for i, v in rows}
    want = {i: (51 * v - sum(x.values())) ** 2 for i, v in x.items()}
    assert got == {i: v if v < 2**63 else None for i, v in want.items()}
    assert whitening.LIMIT / 1024 > 2e6 and vectors.where(whitening.usable()).count() == 51
