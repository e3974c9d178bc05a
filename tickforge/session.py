"""Session construction and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, and Arrow batches for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "tickforge", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime settings that can change on a live session."""
    if spark.conf.get("spark.tickforge.configured", "false") == "true":
        return
    spark.conf.set("spark.tickforge.configured", "true")
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.ui"):
            continue
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Jobs that must cut lineage or stage a layer write under the cluster's
    ``spark.checkpoint.dir``.  Where that is unset they use a folder below
    ``spark.sql.warehouse.dir``, which every executor can reach as well; a
    machine-local temporary folder is never used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_staging"
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared directory."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df, name: str):
    """Write ``df`` once as Parquet under the shared folder and return the stored table.

    Cuts lineage like a checkpoint, but stays columnar, compressed and prunable,
    and is never computed twice when several branches read it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make ``tickforge`` importable on executors of a session started elsewhere.

    Zips the package next to the driver once per session and hands it to
    ``addPyFile``, Spark's own way of distributing Python code.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_tickforge_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="tickforge-"), "tickforge.zip")
    with zipfile.ZipFile(out, "w") as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    sc._tickforge_shipped = True


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of about 4 MB, so that long texts do not fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def materialize(df):
    """Compute ``df`` once into the shared folder.

    Used where one expensive intermediate (a Python scan) feeds several
    branches of a plan: its lineage is cut and every branch reads the stored
    columns it needs.
    """
    return stage(df, "step")
