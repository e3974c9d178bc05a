"""Shared parts of the operators that find spans in texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.batches import slices
from tickforge.session import ship_package

# A span: kind, start and end in code points (end exclusive), and how sure it is, from 0 to 1.
Span = tuple[str, int, int, float]
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


def find_spans(docs: DataFrame, find: Callable[[str], list[Span]], column: str = "spans") -> DataFrame:
    """Add the spans that ``find`` returns for each whole text; a null text is empty.

    A column of that name in the input is replaced, and the text is dropped.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(column)
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches):
        for batch in batches:
            for rows in slices(batch):
                found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find(t or "")]
                         for t in rows.column("text").to_pylist()]
                rest = rows.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(found, arrow)], names=[*rest.schema.names, column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text")
    return docs.mapInArrow(run, f"{fields + ', ' if fields else ''}`{column}` {SPAN_TYPE}")


def _only(kind: str) -> Callable[[Column], Column]:
    return lambda k: F.when(k == kind, k)


def digest(spans: DataFrame, kinds: Sequence[str], by_kind: bool) -> DataFrame:
    """Counts of ``kinds``, a checksum of their spans, and all spans as text.

    Spans are ordered by kind and start, or by start and kind.
    """
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(kinds) for x in (k, i)])

    def written(column):
        keys = F.transform(column, lambda s: F.struct(
            *([F.coalesce(rank[s["kind"]], F.lit(len(kinds))), s["start"]] if by_kind else
              [s["start"], F.coalesce(rank[s["kind"]], F.lit(len(kinds)))]),
            s["end"], F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text")))
        return F.array_join(F.transform(F.array_sort(keys), lambda k: k["text"]), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    found = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(found, _only(k)))).cast("long").alias(f"n_{k}") for k in kinds]
    return spans.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))

