"""Whitening of embeddings with eigenvectors refined in higher precision.

1. One pass counts and sums all vectors; a second one multiplies them, centred on the
   mean.  Both work on whole numbers and are exact, so the covariance doesn't depend on
   how Spark deals the rows.
2. Eigenvectors of the covariance are computed in single precision, which is cheap, and
   then corrected by matrix products in extended precision (Ogita and Aishima).  Each
   step doubles the correct digits.
3. Eigenvalues that the current precision can't tell apart form a cluster.  The
   covariance, shifted by the cluster's mean value and projected on its vectors, is a
   small problem of its own, in which their differences are large; its solution turns
   the cluster's vectors before the next step.
4. Vectors are projected on the components and divided by their standard deviations.

Vectors that are null, or hold a null or non-finite component, take no part, and nor do
those with a scaled component beyond ``LIMIT``.  Shorter vectors end in zeros.  Repeated rows count each
time.  Components without variance are left out; an empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.batches import ragged
from tickforge.session import ship_package

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
LIMIT = 2.0**31
HALF = 1 << 16  # whole numbers are multiplied in two halves, so that sums stay exact in 64-bit floats
ROWS = 1 << 16  # most rows multiplied at once, for the same reason
STEPS = 12


@dataclass
class Whitening:
    """The fitted transformation; ``centre + sums / n`` is the exact mean."""

    n: int
    centre: np.ndarray  # whole numbers next to the mean
    sums: np.ndarray  # of all vectors, less the centre
    trace: float
    values: np.ndarray  # eigenvalues, falling
    vectors: np.ndarray  # eigenvectors, in columns

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows of whole numbers less the centre."""
        return (x - self.sums.astype(float) / self.n) @ (self.vectors / np.sqrt(self.values))


def usable(embedding: str = "embedding") -> Column:
    """Whether a vector takes part."""
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < LIMIT)
    return F.coalesce(F.col(embedding).isNotNull() & F.forall(embedding, fits), F.lit(False))


def whole(lists: pa.Array, dim: int) -> np.ndarray:
    """Scaled components as whole numbers, one row for each vector."""
    n = lists.value_lengths().to_numpy()
    out = np.zeros((len(n), dim))
    out.reshape(-1)[ragged(np.arange(len(n)) * dim, n)] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * SCALE).astype(np.int64) + OFFSET


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers below 2**32, exact, as Python's whole numbers."""
    total = np.zeros((x.shape[1],) * 2, object)
    for rows in np.split(x, range(ROWS, len(x), ROWS)):
        low = rows % HALF
        high, low = ((rows - low) // HALF).astype(float), low.astype(float)
        part = lambda a, b: (a.T @ b).astype(np.int64).astype(object)
        mixed = part(high, low)
        total += part(high, high) * HALF**2 + (mixed + mixed.T) * HALF + part(low, low)
    return total


def _sums(vectors: DataFrame, of, width: int) -> list[int]:
    """Exact sums of ``width`` numbers that ``of`` returns for each batch of vectors; added up by Spark."""
    def partial(batches):
        total = np.zeros(width, object)
        for batch in batches:
            total += of(batch.column("embedding"))
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(width), pa.int32()), "part": pa.array([str(x) for x in total])})

    parts = vectors.select("embedding").mapInArrow(partial, "at int, part string")
    rows = parts.groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    out = [0] * width
    for r in rows:
        out[r["at"]] = int(r["total"])
    return out


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric matrix, to more than double precision where the machine has it."""
    a = matrix.astype(np.longdouble)
    size = np.abs(a).max() or np.longdouble(1)
    a = a / size
    one = np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    least = 8 * len(a) * np.finfo(np.longdouble).eps
    for _ in range(STEPS):
        r, s = one - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2  # corrections of close vectors must not differ by rounding
        value = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-value, kind="stable")
        x, value, r, s = x[:, order], value[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        unsure = 2 * (np.linalg.norm((s - np.diag(value)).astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(r.astype(float)))
        if max(np.abs(r).max(), np.abs(s - np.diag(np.diag(s))).max()) < least:
            break
        gap = value[None, :] - value[:, None]
        apart = np.abs(gap) > unsure
        fix = np.where(apart, (s + value[None, :] * r) / np.where(apart, gap, 1), r / 2)
        x = x + x @ fix
        for group in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(value) > unsure) + 1):
            if len(group) > 1:
                # What is left of the matrix in the cluster, scaled up to full precision.
                inner = x[:, group].T @ (a - value[group].mean() * one) @ x[:, group]
                scale = np.abs(inner).max()
                if scale > least:
                    turn = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(float))[1][:, ::-1]
                    x[:, group] = x[:, group] @ turn.astype(np.longdouble)
    value = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-value, kind="stable")
    x = x[:, order]
    x = x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(a))])  # the largest entry is positive
    return value[order] * size, x


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all usable ``vectors``; None without any.

    The driver holds the covariance only, a number for each pair of dimensions.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.where(usable())
    dim = vectors.agg(F.max(F.size("embedding"))).first()[0]
    if not dim:
        return None
    n, *sums = _sums(vectors, lambda v: np.array([len(v), *whole(v, dim).sum(axis=0).tolist()], object), dim + 1)
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    left = np.array([s - n * int(c) for s, c in zip(sums, centre)], object)
    inner = np.array(_sums(vectors, lambda v: products(whole(v, dim) - centre).reshape(-1), dim * dim), object).reshape(dim, dim)
    exact = n * inner - np.outer(left, left)
    covariance = np.array([[np.longdouble(int(c)) for c in row] for row in exact]) / np.longdouble(n) / np.longdouble(n)
    values, x = eigen(covariance)
    real = np.flatnonzero(values[:components] > values[0] * np.longdouble(1e-14))
    return Whitening(n, centre, left, float(np.trace(covariance)), values[real].astype(float), x[:, real].astype(float))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Usable ``vectors`` (``vec_id, embedding``) as ``vec_id, deviation, whitened``.

    ``deviation`` is the squared distance from the mean, times ``n`` squared, exact; null where it needs more than 64 bits.
    """
    ship_package(vectors.sparkSession)
    dim, k = len(fitted.centre), len(fitted.values)

    def run(batches):
        for batch in batches:
            x = whole(batch.column("embedding"), dim) - fitted.centre
            far = x.astype(object) * fitted.n - fitted.sums if np.abs(x).max(initial=0) >= 2**62 // fitted.n else x * fitted.n - fitted.sums.astype(np.int64)
            fits = (far.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = (far[fits] * far[fits]).sum(axis=1).astype(np.int64)
            all_ = np.zeros(len(x), np.int64)
            all_[fits] = deviation
            flat = pa.array(fitted.apply(x).reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(all_, mask=~fits), pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * k, pa.int32()), flat)],
                names=["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.where(usable()).select("vec_id", "embedding").mapInArrow(run, f"vec_id {kind}, deviation long, whitened array<double>")


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``vectors`` and the identity, measured over all rows."""
    dim, k = len(fitted.centre), len(fitted.values)

    def partial(batches):
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            y = fitted.apply(whole(batch.column("embedding"), dim) - fitted.centre)
            y = np.hstack([y, np.ones((len(y), 1))])
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(total.size), pa.int32()), "part": total.reshape(-1)})

    total = np.zeros((k + 1) ** 2)
    for r in (vectors.where(usable()).select("embedding").mapInArrow(partial, "at int, part double")
              .groupBy("at").agg(F.sum("part").alias("total")).collect()):
        total[r["at"]] = r["total"] / fitted.n
    total = total.reshape(k + 1, k + 1)
    return float(np.abs(total[:k, :k] - np.outer(total[k, :k], total[k, :k]) - np.eye(k)).max())


def embeddings_whitened(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on the eight strongest components, one row for each."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    fitted = fit(vectors)
    if fitted is None or not len(fitted.values):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    share = F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.values])
    return (whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                    share[F.col("at")].alias("explained"), F.lit(identity_error(vectors, fitted)).alias("identity_error")))
