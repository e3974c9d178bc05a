"""Packing documents into sequences by exact complements.

Only the number of pieces of each length matters for where pieces go, and there
are at most as many lengths as a sequence has tokens.  So the plan is made from
that small table: for each length, longest first, find one, two or three other
lengths that fill the sequence exactly, and use the combination as often as
pieces last.  What has no complement is packed best-fit.  Spark then deals the
plan's places out to the pieces: the nth piece of a length gets the nth place.

Texts longer than a sequence are cut into pieces.  A null text is an empty
document, which still has its end id.  Repeated rows are packed like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.batches import slices
from tickforge.llm.tokens import checksum, tokenizer_path, worker_tokens
from tickforge.session import ship_package, stage

CAPACITY = 4096


def cut_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Encode ``text`` and cut it: ``doc_id, piece, start, length, ids_crc32``."""
    ship_package(docs.sparkSession)
    path = tokenizer or tokenizer_path()

    def cut(batches):
        tokens = worker_tokens(path)
        for batch in batches:
            for rows in slices(batch):
                ids, n = tokens.encode(rows.column("text"))
                pieces = -(-n // capacity)
                doc = np.repeat(np.arange(len(n)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(n[doc] - start, capacity)
                at = np.cumsum(length) - length
                crc = [checksum(ids[i:j]) for i, j in zip(at, at + length)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array(crc, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _complement(free: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """At most three lengths that have pieces left and add up to ``gap``; large ones first."""
    if gap == 0:
        return ()
    if free[gap]:
        return (gap,)

    def pair(total: int, least: int) -> tuple[int, int] | None:
        low = np.arange(least, total // 2 + 1)
        fits = np.flatnonzero((free[low] > 0) & (free[total - low] > (2 * low == total)))
        return (int(total - low[fits[-1]]), int(low[fits[-1]])) if len(fits) else None

    if found := pair(gap, 1):
        return found
    for third in np.flatnonzero(free[:gap // 3 + 1])[::-1].tolist():
        free[third] -= 1
        found = pair(gap - third, third)
        free[third] += 1
        if found:
            return (*found, third)
    return None


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each length) and how many sequences follow each, from the pieces of each length."""
    free = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        free[length] = n
    plan: list[tuple[dict[int, int], int]] = []
    for longest in range(capacity, 0, -1):
        while free[longest]:
            free[longest] -= 1
            found = _complement(free, capacity - longest)
            free[longest] += 1
            if found is None:
                break
            pattern = {n: (longest, *found).count(n) for n in (longest, *found)}
            times = min(int(free[n]) // k for n, k in pattern.items())
            for n, k in pattern.items():
                free[n] -= k * times
            plan.append((pattern, times))

    # Best fit: each length, longest first, goes where it leaves the smallest gap.
    gaps = np.zeros(capacity + 1, dtype=np.int64)
    open_: dict[int, list[tuple[dict[int, int], int]]] = {}

    def put(pattern: dict[int, int], times: int) -> None:
        gap = capacity - sum(n * k for n, k in pattern.items())
        gaps[gap] += times
        open_.setdefault(gap, []).append((pattern, times))

    for length in range(capacity, 0, -1):
        left = int(free[length])
        while left:
            fits = np.flatnonzero(gaps[length:])
            if len(fits):
                gap = length + int(fits[0])
                pattern, times = open_[gap].pop()
                gaps[gap] -= times
                used = min(left, times)
                if times > used:
                    put(pattern, times - used)
                put(pattern | {length: pattern.get(length, 0) + 1}, used)
                left -= used
            else:
                each = capacity // length
                if left >= each:
                    put({length: each}, left // each)
                if left % each:
                    put({length: left % each}, 1)
                left = 0
    return plan + [p for patterns in open_.values() for p in patterns]


def _places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Runs of places, by length and rank: length, first rank, pieces in a sequence, first sequence, offset."""
    runs, ranks, sequence = [], {}, 0
    for pattern, times in plan:
        offset = 0
        for length, k in pattern.items():
            runs.append((length, ranks.get(length, 0), k, sequence, offset))
            ranks[length] = ranks.get(length, 0) + k * times
            offset += length * k
        sequence += times
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id, piece, length`` and others), which are read more than once."""
    spark = pieces.sparkSession
    ship_package(spark)
    # One number per length, at most ``capacity`` of them.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = spark.sparkContext.broadcast(_places(plan_packing(counts, capacity)))

    # A piece's rank among those of its length: its rank in a bucket, after all earlier buckets.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = sizes.select("length", "bucket", (F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n"))
                          .alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    ranked = (dealt.withColumn("rank", rank).join(before, ["length", "bucket"])
              .withColumn("rank", F.col("rank") + F.col("before")).select(*pieces.columns, "rank"))

    def place(batches):
        table = runs.value
        key = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, k, sequence, offset = table[np.searchsorted(key, (length << 48) + rank, side="right") - 1].T
            step = rank - first
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["rank"]).columns, pa.array(sequence + step // k), pa.array(offset + step % k * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def documents_packed(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    return pack(stage(cut_pieces(spark.read.parquet(f"{root}/documents.parquet")), "pieces"))
