"""Exact search for the vectors with the highest inner products, in an M-tree.

Inner products become distances in one more dimension, in which all vectors are
equally long; there the triangle inequality holds.  The tree has three levels:

* routing vectors, a fixed number that every task knows, each with the radius
  that covers all vectors nearest to it;
* pages of bounded size below them, stored as a table, one row each;
* nodes inside a page, each with a centre, a radius and every member's distance
  to the centre.

Queries travel in blocks.  A block first searches one page for a bound, then all
pages whose routing radius can still hold something better, nodes with the most
promising bound first.  Nodes and members that the stored distances rule out are
never compared.  Scores are integers, so ties are exact; they go to smaller ids.

Vectors that are null, or hold a null or non-finite component, and rows without
an id take no part.  Equal rows count once.  Missing components of shorter
vectors are 0.  Scores must stay below 2**53.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.batches import ragged
from tickforge.session import ship_package, stage

SCALE = 1024
ROUTES = 256  # routing vectors
PAGE = 4096  # vectors in a page, about
BLOCK = 256  # queries in a block, about
SLACK = 1e-6  # relative rounding error that bounds allow for


@dataclass
class Space:
    """What every task knows: the routing vectors, their radii, and the common length of all vectors."""

    routes: np.ndarray
    square: float
    radius: np.ndarray

    def lift(self, x: np.ndarray) -> np.ndarray:
        """The coordinate that makes vectors equally long."""
        return np.sqrt(np.maximum(self.square - (x * x).sum(axis=1), 0))

    def between(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Distances of stored vectors."""
        same = x @ y.T + np.outer(self.lift(x), self.lift(y))
        return np.sqrt(np.maximum(2 * (self.square - same), 0))

    def from_query(self, q: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Distances of queries, which lie in the plane, to stored vectors."""
        return np.sqrt(np.maximum((q * q).sum(axis=1)[:, None] + self.square - 2 * (q @ y.T), 0))

    def reach(self, q: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Distance up to which a vector can have a score of ``least``, rounded up."""
        total = (q * q).sum(axis=1) + self.square
        return np.sqrt(np.maximum(total - 2 * least, 0) + SLACK * (total + 1))


def matrix(lists: pa.Array, dim: int) -> np.ndarray:
    """Rows of equal length from lists, with zeros at the end of short ones."""
    n = lists.value_lengths().to_numpy()
    out = np.zeros((len(n), dim))
    out.reshape(-1)[ragged(np.arange(len(n)) * dim, n)] = lists.flatten().to_numpy()
    return out


def rounded(embedding: str) -> Column:
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))


def _build(rows: pd.DataFrame, space: Space) -> pd.DataFrame:
    """Arrange a page's vectors in nodes around centres taken from the page."""
    x = np.stack(rows["vector"].to_numpy())
    ids = rows["vec_id"].to_numpy(np.int64)
    order = np.argsort(ids)
    x, ids = x[order], ids[order]
    centres = x[np.linspace(0, len(x) - 1, math.isqrt(len(x)), dtype=int)]
    far = space.between(x, centres)
    node = far.argmin(axis=1)
    order = np.argsort(node, kind="stable")
    parts = (ids[order], x[order], centres, far[order, node[order]], np.bincount(node, minlength=len(centres)))
    return pd.DataFrame([[int(rows["page"].iloc[0]), int(rows["route"].iloc[0]), *(p.tobytes() for p in parts)]],
                        columns=["page", "route", "ids", "vectors", "centres", "parent", "sizes"])


PAGES = "page long, route long, ids binary, vectors binary, centres binary, parent binary, sizes binary"


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -score), axis=-1)[:, :k]
    return np.take_along_axis(score, order, 1), np.take_along_axis(ids, order, 1)


def _search(page: dict, own: np.ndarray, q: np.ndarray, least: np.ndarray, space: Space, k: int):
    """The k best vectors of one page for each query, if they reach ``least``."""
    dim = q.shape[1]
    ids, sizes = np.frombuffer(page["ids"], np.int64), np.frombuffer(page["sizes"], np.int64)
    x, centres = (np.frombuffer(page[c]).reshape(-1, dim) for c in ("vectors", "centres"))
    parent, ends = np.frombuffer(page["parent"]), np.cumsum(sizes)
    score = np.full((len(q), k), -np.inf)
    found = np.full((len(q), k), np.iinfo(np.int64).max)
    far = space.from_query(q, centres)
    radius = np.array([parent[e - n:e].max() if n else -np.inf for e, n in zip(ends, sizes)])
    for node in np.argsort((far - radius).min(axis=0)):
        if not sizes[node]:
            continue
        reach = space.reach(q, np.maximum(least, score[:, -1]))
        open_ = np.flatnonzero(far[:, node] - radius[node] <= reach)
        if not len(open_):
            continue
        at = slice(ends[node] - sizes[node], ends[node])
        near = np.abs(far[open_, node, None] - parent[at]) <= reach[open_, None]
        some = near.any(axis=0)
        inner = q[open_] @ x[at][some].T
        inner[~near[:, some] | (own[open_, None] == ids[at][some])] = -np.inf
        better = (inner >= np.maximum(least, score[:, -1])[open_, None]).any(axis=1) & (inner > -np.inf).any(axis=1)
        rows = open_[better]
        if len(rows):
            named = np.where(inner[better] > -np.inf, ids[at][some], np.iinfo(np.int64).max)
            score[rows], found[rows] = _best(np.hstack([score[rows], inner[better]]), np.hstack([found[rows], named]), k)
    return score, found


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best other vectors for each query row of ``vectors`` (``vec_id, embedding``): ``query_id, rank, vec_id, score``."""
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("is_query"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & whole)
            .select("vec_id", "is_query", rounded("embedding").alias("vector")).distinct())
    rows = stage(rows, "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    dim, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    dim, routes = max(dim or 0, 1), rows.select("vector").orderBy(F.xxhash64("vec_id"), "vector").limit(ROUTES).collect()
    if not routes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centres = matrix(pa.array([r["vector"] for r in routes], pa.list_(pa.float64())), dim)
    space = Space(centres, float(longest), np.zeros(len(centres)))

    def assign(batches):
        for batch in batches:
            x = matrix(batch.column("vector"), dim)
            far = space.between(x, space.routes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("is_query"), pa.array(far.argmin(axis=1)), pa.array(far.min(axis=1)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * dim, pa.int32()), pa.array(x.reshape(-1)))],
                names=["vec_id", "is_query", "route", "far", "vector"])

    placed = stage(rows.mapInArrow(assign, "vec_id long, is_query boolean, route long, far double, vector array<double>"), "routed")
    # One row for each routing vector.
    sizes = placed.groupBy("route").agg(F.max("far").alias("radius"), F.count("*").alias("n"), F.count_if("is_query").alias("q")).collect()
    space.radius = np.full(len(centres), -np.inf)
    for r in sizes:
        space.radius[r["route"]] = r["radius"]
    part = lambda size, most: F.pmod(F.xxhash64("vec_id", "vector"), F.element_at(F.create_map(*[
        F.lit(x) for r in sizes for x in (r["route"], max(1, -(-r[size] // most)))]), F.col("route")))
    pages = stage(placed.withColumn("page", F.col("route") * (1 << 32) + part("n", PAGE)).groupBy("page")
                  .applyInPandas(lambda g: _build(g, space), PAGES), "pages")

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        q = np.stack(rows["vector"].to_numpy())
        return pd.DataFrame([[int(rows["block"].iloc[0]), int(rows["route"].iloc[0]), rows["vec_id"].to_numpy(np.int64).tobytes(),
                              q.tobytes(), np.full(len(q), -np.inf).tobytes()]], columns=["block", "route", "own", "q", "least"])

    asked = stage(placed.where("is_query").withColumn("block", F.col("route") * (1 << 32) + part("q", BLOCK)).groupBy("block")
                  .applyInPandas(block, "block long, route long, own binary, q binary, least binary"), "query-blocks")

    def search(batches):
        for batch in batches:
            for r in batch.to_pylist():
                own, q, least = np.frombuffer(r["own"], np.int64), np.frombuffer(r["q"]).reshape(-1, dim), np.frombuffer(r["least"])
                score, ids = _search(r, own, q, least, space, k)
                at, _ = np.nonzero(score > -np.inf)
                hit = score > -np.inf
                yield pa.RecordBatch.from_pydict({"block": np.full(len(at), r["block"]), "at": at, "query_id": own[at],
                                                  "vec_id": ids[hit], "score": score[hit].astype(np.int64)})

    found = "block long, at long, query_id long, vec_id long, score long"
    best = F.row_number().over(Window.partitionBy("block", "at").orderBy(F.desc("score"), "vec_id"))
    own_page = pages.where(F.col("page") % (1 << 32) == 0).drop("route")
    first = asked.join(own_page, F.col("route") == F.floor(F.col("page") / (1 << 32))).mapInArrow(search, found)
    bounds = stage(first.withColumn("rank", best).where(F.col("rank") == k)
                   .groupBy("block").agg(F.collect_list(F.struct("at", "score")).alias("bounds")), "bounds")

    def route(batches):
        for batch in batches:
            for r in batch.to_pylist():
                q = np.frombuffer(r["q"]).reshape(-1, dim)
                least = np.full(len(q), -np.inf)
                for b in r["bounds"] or []:
                    least[b["at"]] = b["score"]
                near = space.from_query(q, space.routes) - space.radius <= space.reach(q, least)[:, None]
                to = np.flatnonzero(near.any(axis=0))
                yield pa.RecordBatch.from_pydict({"block": [r["block"]] * len(to), "route": to, "own": [r["own"]] * len(to),
                                                  "q": [r["q"]] * len(to), "least": [least.tobytes()] * len(to)})

    targets = asked.join(bounds, "block", "left").mapInArrow(route, "block long, route long, own binary, q binary, least binary")
    return (targets.join(pages, "route").mapInArrow(search, found).withColumn("rank", best).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embeddings_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten best matches for every hundredth embedding among all others."""
    return top_products(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
