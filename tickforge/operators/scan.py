"""Keyed ordered scans and skew-safe carry-forward.

Two building blocks cover everything that needs sequential state:

* :func:`carry_forward` - "last non-NULL value at or before this row" per key,
  computed in two levels (inside fixed order buckets, then across the small
  table of bucket summaries) so that a hot key is spread over many tasks.
* :func:`keyed_scan` - a user state machine run over each key's rows in order.
  Rows are hash-partitioned by key and sorted inside partitions; the state
  machine sees Arrow batches in order and keeps state across batches, so
  memory holds one key's state, never a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _attach(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``right`` to ``left`` on ``on`` with NULL matching NULL, as a window partition groups them."""
    on = list(on)
    alias = [f"_on{i}" for i in range(len(on))]
    renamed = right.select(*[F.col(c).alias(a) for c, a in zip(on, alias)],
                           *[c for c in right.columns if c not in on])
    cond = [F.col(c).eqNullSafe(F.col(a)) for c, a in zip(on, alias)]
    return left.join(renamed, cond, how).drop(*alias)


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                  out: str, bucket: Column, inclusive: bool = True) -> DataFrame:
    """Add ``out`` = last non-NULL ``value`` at or before each row, per ``keys``.

    With ``inclusive=False`` only rows strictly before count, so a never-NULL
    struct value turns this into a skew-safe ``lag``.  ``order`` must then be
    unique within a key.

    ``bucket`` must be a coarse, non-decreasing function of ``order`` (for
    example an id divided by a width).  The first level runs a window per
    (key, bucket); the second level carries each bucket's last value into
    later buckets through a table with one row per (key, bucket).
    """
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    tmp = df.withColumn("_bkt", bucket).withColumn("_val", value)
    w_in = (Window.partitionBy(*keys, "_bkt").orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1))
    tmp = tmp.withColumn("_in", F.last("_val", ignorenulls=True).over(w_in))
    # One row per (key, bucket): the bucket's last non-NULL value.  max_by skips
    # rows whose ordering is NULL, which drops rows without a value.
    summary = tmp.groupBy(*keys, "_bkt").agg(
        F.max_by("_val", F.when(F.col("_val").isNotNull(), F.struct(*order_cols))).alias("_last"))
    w_across = (Window.partitionBy(*keys).orderBy("_bkt")
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*keys, "_bkt", F.last("_last", ignorenulls=True).over(w_across).alias("_carry"))
    return (_attach(tmp, carry, [*keys, "_bkt"], "left")
            .withColumn(out, F.coalesce(F.col("_in"), F.col("_carry")))
            .drop("_bkt", "_val", "_in", "_carry"))


class ScanState:
    """State machine for one key.  Subclasses override :meth:`feed`.

    ``feed`` receives consecutive chunks of the key's rows in order and
    returns output rows (a DataFrame, or None).  ``finish`` is called once
    after the key's last row.
    """

    def __init__(self, key: tuple):
        self.key = key

    def feed(self, chunk: pd.DataFrame) -> pd.DataFrame | None:
        raise NotImplementedError

    def finish(self) -> pd.DataFrame | None:
        return None


def _key_frame(pdf: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    return pdf[list(keys)].astype(object).where(pdf[list(keys)].notna(), "\u0000null")


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               factory: Callable[[tuple], ScanState], schema: str,
               whole: Sequence[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Run ``factory(key)`` state machines over each key's rows in ``order``.

    ``whole`` names columns whose runs must reach ``feed`` in one chunk (for
    example a message id whose rows are applied together); a run cut by a
    batch boundary is held back and prepended to the next batch.
    """
    from tickforge.session import ship_package

    ship_package(df.sparkSession)
    keys = list(keys)
    whole = list(whole or [])
    parts = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    ordered = parts.sortWithinPartitions(*keys, *order)

    def emit(out: pd.DataFrame | None) -> Iterable[pd.DataFrame]:
        if out is not None and len(out):
            yield out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: ScanState | None = None
        current = None
        carry: pd.DataFrame | None = None

        def process(pdf: pd.DataFrame):
            nonlocal state, current
            kf = _key_frame(pdf, keys)
            change = kf.ne(kf.shift()).any(axis=1)
            run_id = change.cumsum().to_numpy()
            starts = [0, *list((run_id[1:] != run_id[:-1]).nonzero()[0] + 1), len(pdf)]
            for a, b in zip(starts[:-1], starts[1:]):
                chunk = pdf.iloc[a:b]
                k = tuple(kf.iloc[a])
                if k != current:
                    if state is not None:
                        yield from emit(state.finish())
                    current = k
                    state = factory(tuple(chunk.iloc[0][keys]))
                yield from emit(state.feed(chunk.reset_index(drop=True)))

        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
                carry = None
            if not len(pdf):
                continue
            if whole:
                tail = pdf[keys + whole].astype(object)
                last = tail.iloc[-1]
                same = (tail == last).all(axis=1).to_numpy()
                cut = len(pdf)
                while cut > 0 and same[cut - 1]:
                    cut -= 1
                if cut == 0:
                    carry = pdf
                    continue
                carry = pdf.iloc[cut:].reset_index(drop=True)
                pdf = pdf.iloc[:cut].reset_index(drop=True)
            yield from process(pdf)
        if carry is not None and len(carry):
            yield from process(carry)
        if state is not None:
            yield from emit(state.finish())

    return ordered.mapInPandas(run, schema)


def running_index(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  out: str = "idx") -> DataFrame:
    """1-based position of each row in its key's order, computed without one task per key.

    Rows are numbered inside (key, bucket); each bucket's offset is the row
    count of the buckets before it, summed over a table with one row per
    (key, bucket).  ``bucket`` must be non-decreasing in ``order``.
    """
    keys = list(keys)
    x = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(*keys, "_bkt").orderBy(*[F.col(c) for c in order])
    x = x.withColumn("_rn", F.row_number().over(w))
    counts = x.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, "_bkt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (_attach(x, counts, [*keys, "_bkt"]).withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_bkt", "_rn", "_off"))


def time_grid(spans: DataFrame, keys: Sequence[str], first_us: Column, last_us: Column, step_us: int,
              out: str = "grid_time") -> DataFrame:
    """Grid timestamps ``first_us, first_us + step, ... <= last_us`` per key.

    Points are generated per hour-sized chunk, so no single row holds a long
    array however long the span is.
    """
    keys = list(keys)
    chunk = max(1, 3_600_000_000 // step_us) * step_us
    s = spans.select(*keys, first_us.alias("_g0"), last_us.alias("_g1")).where("_g0 <= _g1")
    s = s.select(*keys, "_g1", F.explode(F.sequence("_g0", "_g1", F.lit(chunk).cast("long"))).alias("_c0"))
    pts = s.select(*keys, F.explode(F.sequence(F.col("_c0"), F.least(F.col("_g1"), F.col("_c0") + chunk - step_us),
                                              F.lit(step_us).cast("long"))).alias("_g"))
    return pts.select(*keys, F.timestamp_micros("_g").alias(out))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, bucket: Column,
                  out: str, how: str = "sum") -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` per key in ``order`` (inclusive), split by bucket.

    The aggregate inside (key, bucket) is a window; earlier buckets contribute
    through a per-bucket summary table, like :func:`running_index`.  Exact for
    decimals.
    """
    keys = list(keys)
    agg = {"sum": F.sum, "max": F.max}[how]
    x = df.withColumn("_bkt", bucket).withColumn("_val", value)
    w = (Window.partitionBy(*keys, "_bkt").orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.withColumn("_in", agg("_val").over(w))
    totals = x.groupBy(*keys, "_bkt").agg(agg("_val").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_bkt", agg("_t").over(before).alias("_off"))
    dtype = x.schema["_val"].dataType
    if how == "sum":
        zero = F.lit(0).cast(dtype)
        out_col = F.when(F.col("_in").isNotNull() | F.col("_off").isNotNull(),
                         F.coalesce(F.col("_in"), zero) + F.coalesce(F.col("_off"), zero))
    else:
        out_col = F.greatest(F.col("_in"), F.col("_off"))
    return (_attach(x, totals, [*keys, "_bkt"]).withColumn(out, out_col.cast(dtype))
            .drop("_bkt", "_val", "_in", "_off"))


def segmented_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, cut: Column,
                    bucket: Column, out: str, after: bool = True) -> DataFrame:
    """Running sum of ``value`` per key in ``order`` that starts anew after each row where ``cut`` holds.

    With ``after`` unset it starts anew with that row itself.

    A stretch between two such rows is summed on its own, so nothing of earlier
    stretches is left in floating-point sums.  Each bucket hands on its sum since
    its last cut, and whether it has one; these pairs combine over a table with
    one row per (key, bucket), like :func:`running_total`.
    """
    keys = list(keys)
    x = df.withColumns({"_bkt": bucket, "_val": value, "_end": F.coalesce(cut, F.lit(False))})
    rows = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    before = rows.rowsBetween(Window.unboundedPreceding, -1 if after else 0)
    x = x.withColumn("_seg", F.coalesce(F.sum(F.col("_end").cast("long")).over(before), F.lit(0)))
    stretch = Window.partitionBy(*keys, "_bkt", "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(x.schema["_val"].dataType)
    x = x.withColumn("_in", F.coalesce(F.sum("_val").over(stretch), zero))
    handed = F.when(F.col("_end") & F.lit(after), zero).otherwise(F.col("_in"))
    tails = x.groupBy(*keys, "_bkt").agg(F.max_by(handed, F.struct(*order)).alias("_tail"), F.max("_end").alias("_cut"))
    buckets = Window.partitionBy(*keys).orderBy("_bkt")
    tails = tails.withColumn("_run", F.sum(F.col("_cut").cast("long")).over(buckets))
    since = Window.partitionBy(*keys, "_run").orderBy("_bkt").rowsBetween(Window.unboundedPreceding, 0)
    tails = tails.withColumn("_tail", F.sum("_tail").over(since))
    tails = tails.select(*keys, "_bkt", F.lag("_tail").over(buckets).alias("_off"))
    total = F.col("_in") + F.when(F.col("_seg") == 0, F.coalesce("_off", zero)).otherwise(zero)
    return (_attach(x, tails, [*keys, "_bkt"]).withColumn(out, total.cast(x.schema["_val"].dataType))
            .drop("_bkt", "_val", "_end", "_seg", "_in", "_off"))


def neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], bucket: Column,
              offset: int = 1, prefix: str = "next_") -> DataFrame:
    """Attach ``cols`` of the row ``offset`` positions later (negative: earlier) in each key's order.

    A skew-safe ``lead``/``lag``: rows get their running position and are
    joined to the row at position + offset by equi-join.
    """
    keys = list(keys)
    x = running_index(df, keys, order, bucket, "_pos")
    other = x.select(*keys, (F.col("_pos") - offset).alias("_pos"), *[F.col(c).alias(prefix + c) for c in cols])
    return _attach(x, other, [*keys, "_pos"], "left").drop("_pos")
