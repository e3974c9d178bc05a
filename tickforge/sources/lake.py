"""Partitioned Parquet layers of the market-data lake.

Layers are partitioned by instrument and UTC date parts (plus the bucket
width for features).  Writes use dynamic partition overwrite so a rerun or a
delta load replaces only the partitions it touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_layer(df: DataFrame, path: str, partitions: Sequence[str], sort: Sequence[str] = ("timestamp",)) -> None:
    """Write ``df`` under ``path``, replacing only the partitions present in ``df``.

    Rows are clustered by partition values and sorted inside each task (not a
    global sort), so every partition folder gets few, time-ordered files.
    """
    parts = list(partitions)
    order = [c for c in sort if c in df.columns]
    out = df.repartition(*parts).sortWithinPartitions(*parts, *order)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def read_layer(spark: SparkSession, path: str, since: dt.datetime | None = None,
               filters: dict[str, object] | None = None, schema: str | None = None) -> DataFrame | None:
    """Read a layer, pruned by partition values and ``timestamp >= since``.

    The date predicate is stated on the ``year``/``month``/``day`` partition
    columns as well, so whole folders before ``since`` are never listed.
    A declared ``schema`` (partition columns included) stops partition values
    such as symbols from being type-inferred.  Returns None when the layer
    does not exist yet.
    """
    try:
        reader = spark.read.option("basePath", path)
        if schema:
            reader = reader.schema(schema)
        df = reader.parquet(path)
    except AnalysisException:
        return None
    for k, v in (filters or {}).items():
        df = df.where(F.col(k).isin(v) if isinstance(v, (list, tuple, set)) else F.col(k) == v)
    if since is not None:
        day = F.make_date("year", "month", "day")
        df = df.where(day >= F.lit(since.date())).where(F.col("timestamp") >= F.lit(since))
    return df


def save_version(df: DataFrame, path: str, stored: int = 0) -> None:
    """Write ``df`` as the version after ``stored`` of a small table below ``path``.

    Readers go on with the version before until this one is complete; earlier versions stay.
    """
    df.write.mode("overwrite").parquet(f"{path}/version={stored + 1:08d}")


def latest_version(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame | None, int]:
    """The newest version of the table below ``path`` and its number; None and 0 before the first one."""
    try:
        table = spark.read.schema(f"{schema}, version int").parquet(path)
    except AnalysisException:
        return None, 0
    newest = table.agg(F.max("version")).first()[0] or 0
    return table.where(F.col("version") == newest).drop("version"), newest
