"""Order-manager logs: cleaning, quarantine, latencies and warehouse loads.

A log is a 15-field CSV per trader run, but real files carry headers, NUL
bytes, compact timestamps, quoted commas and lines of the wrong width.  All
files are cleaned in one pass: lines are split with a quote-aware regular
expression, repaired by width, typed, and either kept or quarantined with a
reason.  Latencies pair the last occurrence of two actions per order; the
report's percentiles come from a sort-based rank (exact, spillable), not an
in-memory buffer per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickforge.session import materialize, scratch_path
from tickforge.sources.tables import read_table

LOG_COLUMNS = ["ts", "orderid", "price", "size", "fillqty", "action", "state", "side", "leavesqty",
               "sym", "ordtype", "tif", "execinst", "rejreason", "strategy"]
LOG_TYPES = {"orderid": "bigint", "price": "double", "size": "double", "fillqty": "double",
             "side": "int", "leavesqty": "double"}
# Commas outside double quotes separate fields.
QUOTE_AWARE_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Action pairs whose latency is measured, in report order.
PAIRS = [("new", "confirm_new"), ("new", "pending_mass_cancel"),
         ("pending_mass_cancel", "confirm_cxl"), ("pending_mass_cancel", "fill")]
PERCENTILES = [("percentile_10", 0.1), ("percentile_50", 0.5), ("percentile_90", 0.9),
               ("percentile_99", 0.99), ("percentile_99_99", 0.9999)]


def split_lines(lines: DataFrame) -> DataFrame:
    """Strip NULs, split each line into fields and repair the timestamp; drop rejects and headers."""
    text = F.regexp_replace("line", "\u0000", "")
    fields = F.transform(F.split(F.col("text"), QUOTE_AWARE_COMMA), lambda x: F.regexp_replace(x, '"', ""))
    out = (lines.select("file", "line_no", text.alias("text"))
           .where(~F.col("text").contains("reject"))
           .withColumn("fields", fields)
           .withColumn("field_count", F.size("fields"))
           .where(~F.coalesce(F.get(F.col("fields"), 1) == "orderid", F.lit(False))))
    ts_text = F.regexp_replace(F.get(F.col("fields"), 0), r"^(\d{4})(\d{2})(\d{2})T", "$1-$2-$3 ")
    return out.withColumn("ts", F.try_to_timestamp(ts_text, F.lit(TS_FORMAT)))


def _strategy(sym: Column) -> Column:
    return F.when(sym.contains("USDT"), "ftx_market_maker").otherwise("ftx_hedged_market_maker")


def clean_order_log(lines: DataFrame) -> DataFrame:
    """Typed 15-column rows for every line that cleaning can repair."""
    s = split_lines(lines).where(F.col("field_count").between(13, 16) & F.col("ts").isNotNull())
    f = F.col("fields")
    sym = F.get(f, 9)
    repaired = (F.when(F.col("field_count") == 16, F.slice(f, 1, 15))
                .when(F.col("field_count") == 15, f)
                .when(F.col("field_count") == 14, F.concat(f, F.array(_strategy(sym))))
                .otherwise(F.concat(f, F.array(F.lit(""), _strategy(sym)))))
    s = s.withColumn("fields", repaired)
    cols = [F.col("ts")]
    for i, name in enumerate(LOG_COLUMNS[1:], start=1):
        v = F.get(F.col("fields"), i)
        if name in LOG_TYPES:
            v = F.when(v != "", v.try_cast(LOG_TYPES[name]))
        cols.append(v.alias(name))
    return s.select("file", "line_no", *cols)


def quarantine_order_log(lines: DataFrame) -> DataFrame:
    """Lines cleaning cannot repair: wrong width, or a timestamp that does not parse."""
    s = split_lines(lines)
    reason = (F.when(~F.col("field_count").between(13, 16), "width")
              .when(F.col("ts").isNull(), "timestamp"))
    return (s.select("file", "line_no", F.col("field_count").cast("int").alias("field_count"),
                     reason.alias("reason"), F.col("text").alias("line"))
            .where(F.col("reason").isNotNull()))


def order_latencies(clean: DataFrame) -> DataFrame:
    """Signed microseconds between the last occurrences of each action pair, per file and order."""
    actions = sorted({a for pair in PAIRS for a in pair})
    rows = clean.where(F.col("orderid").isNotNull() & (F.col("orderid") != -1)
                       & F.col("action").isin(actions))
    last = rows.groupBy("file", "orderid").agg(*[
        F.max_by(F.unix_micros("ts"), F.when(F.col("action") == a, F.col("line_no"))).alias(a)
        for a in actions])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("from_state"), F.lit(b).alias("to_state"),
                 (F.col(b) - F.col(a)).alias("delta_us")) for a, b in PAIRS]))
    return (last.select("file", "orderid", pairs.alias("p"))
            .select("file", "orderid", "p.from_state", "p.to_state", "p.delta_us")
            .where(F.col("delta_us").isNotNull()))


def latency_report(clean: DataFrame) -> DataFrame:
    """Per file and action pair: count, mean and interpolated percentiles, whole microseconds.

    Percentiles use linear interpolation between order statistics found with
    a window rank, so a large file sorts (and spills) instead of buffering
    every delta in memory.  Pairs without deltas report zeros.
    """
    deltas = order_latencies(clean)
    spark = clean.sparkSession
    key = ["file", "from_state", "to_state"]
    w = Window.partitionBy(*key).orderBy("delta_us")
    ranked = deltas.select(*key, "delta_us", (F.row_number().over(w) - 1).alias("r"),
                           F.count(F.lit(1)).over(Window.partitionBy(*key)).alias("n"))
    picks = []
    for name, p in PERCENTILES:
        pos = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        frac = pos - lo
        picks.append(F.sum(F.when(F.col("r") == lo, F.col("delta_us") * (1 - frac))).alias(f"{name}_lo"))
        picks.append(F.sum(F.when(F.col("r") == hi, F.col("delta_us") * frac)).alias(f"{name}_hi"))
    needed = F.lit(False)
    for _, p in PERCENTILES:
        pos = (F.col("n") - 1) * F.lit(p)
        needed = needed | (F.col("r") == F.floor(pos)) | (F.col("r") == F.ceil(pos))
    stats = deltas.groupBy(*key).agg(F.count(F.lit(1)).alias("count"), F.avg("delta_us").alias("average"))
    pct = ranked.where(needed).groupBy(*key).agg(*picks)
    pct = pct.select(*key, *[(F.coalesce(f"{n}_lo", F.lit(0.0)) + F.coalesce(f"{n}_hi", F.lit(0.0))).alias(n)
                             for n, _ in PERCENTILES])
    first = clean.groupBy("file").agg(
        F.to_date(F.min_by("ts", "line_no")).alias("date"), F.min_by("sym", "line_no").alias("sym"))
    # Four fixed pairs: a constant-size table, broadcast to every file.
    pairs = spark.createDataFrame(PAIRS, "from_state string, to_state string")
    grid = first.crossJoin(F.broadcast(pairs))
    out = grid.join(stats, key, "left").join(pct, key, "left")
    cols = [F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            F.bround(F.coalesce(F.col("average"), F.lit(0.0)), 0).cast("double").alias("average")]
    cols += [F.bround(F.coalesce(F.col(n), F.lit(0.0)), 0).cast("double").alias(n) for n, _ in PERCENTILES]
    return out.select("file", "date", "sym", "from_state", "to_state", *cols)


def filled_order_timeline(clean: DataFrame) -> DataFrame:
    """All rows of every (file, order) with at least one fill, order -1 excluded."""
    filled = (clean.where((F.col("action") == "fill") & (F.col("orderid") != -1))
              .select("file", "orderid").distinct())
    return (clean.join(filled, ["file", "orderid"], "left_semi")
            .select("file", "line_no", "ts", "orderid", "action", "state", "fillqty", "leavesqty", "sym"))


def cancel_attempts(clean: DataFrame) -> DataFrame:
    """Cancel and mass-cancel rows against fill rows, for orders filled at least once."""
    return (clean.where(F.col("orderid").isNotNull() & (F.col("orderid") != -1))
            .groupBy("file", "orderid")
            .agg(F.count_if(F.col("action").isin("cancel", "mass_cancel")).alias("cancels"),
                 F.count_if(F.col("action") == "fill").alias("fill_rows"))
            .where(F.col("fill_rows") > 0))


def _existing(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


WAREHOUSE_SCHEMA = ("source_file string, ts timestamp, orderid bigint, price double, size double, "
                    "fillqty double, action string, state string, side int, leavesqty double, sym string, "
                    "ordtype string, tif string, execinst string, rejreason string, strategy string")


def warehouse_rows(clean: DataFrame) -> DataFrame:
    return clean.select(F.col("file").alias("source_file"), *LOG_COLUMNS)


def append_once(df: DataFrame, path: str, key: str, schema: str) -> DataFrame:
    """Append rows whose ``key`` value (a file name) is not in the table yet; returns what was added."""
    old = _existing(df.sparkSession, path, schema)
    new = df if old is None else df.join(old.select(key).distinct(), key, "left_anti")
    new.write.mode("append").parquet(path)
    return new


def load_order_log_warehouse(lines: DataFrame, table: str, errors: str) -> DataFrame:
    """Append cleaned logs to the warehouse table once per file and log rejected lines per file."""
    rows = warehouse_rows(clean_order_log(lines))
    append_once(rows, table, "source_file", WAREHOUSE_SCHEMA)
    bad = quarantine_order_log(lines)
    bad.write.mode("overwrite").partitionBy("file").parquet(errors)
    return lines.sparkSession.read.schema(WAREHOUSE_SCHEMA).parquet(table)


LATENCY_SCHEMA = ("file string, date date, sym string, from_state string, to_state string, count bigint, "
                  "average double, percentile_10 double, percentile_50 double, percentile_90 double, "
                  "percentile_99 double, percentile_99_99 double")


def append_latency_report(report: DataFrame, table: str) -> DataFrame:
    """Append each file's report rows to the latency table unless the file is already there."""
    return append_once(report, table, "file", LATENCY_SCHEMA)


def write_clean_logs(clean: DataFrame, path: str) -> None:
    """Write the cleaned log as CSV, a folder per source file; only files in ``clean`` are replaced."""
    (clean.repartition("file").sortWithinPartitions("file", "line_no").write.mode("overwrite").option("header", True)
     .option("partitionOverwriteMode", "dynamic").partitionBy("file").csv(path))


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write the lines that cleaning rejected, a folder per source file, likewise."""
    (rejected.repartition("file").sortWithinPartitions("file", "line_no").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(path))


# Jobs over a table folder.

def _clean(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned log, stored once for reports that read it several times."""
    return materialize(clean_order_log(read_table(spark, root, "order_log_lines")))


def clean_order_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned order-manager log of every file, and return its typed rows."""
    clean = materialize(clean_order_log(read_table(spark, root, "order_log_lines")))
    write_clean_logs(clean, scratch_path(spark, "clean-logs"))
    return clean


def order_log_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the order-log lines that cannot be repaired, with their reason, and return them."""
    rejected, path = quarantine_order_log(read_table(spark, root, "order_log_lines")), scratch_path(spark, "quarantine")
    write_quarantine(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path).select(*rejected.columns)


def order_latencies_job(spark: SparkSession, root: str) -> DataFrame:
    """Per file and order, microseconds between paired actions."""
    return order_latencies(_clean(spark, root))


def order_log_latency_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the latency statistics of each file and action pair to the latency table, and return it."""
    table = scratch_path(spark, "latencies")
    append_latency_report(latency_report(_clean(spark, root)), table)
    return spark.read.schema(LATENCY_SCHEMA).parquet(table)


def filled_order_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    """Every log event of orders filled at least once."""
    return filled_order_timeline(_clean(spark, root))


def cancel_attempts_job(spark: SparkSession, root: str) -> DataFrame:
    """Cancels sent to orders that were filled, against fill rows."""
    return cancel_attempts(_clean(spark, root))


def order_log_warehouse_load_job(spark: SparkSession, root: str, table: str, errors: str) -> DataFrame:
    """Load every cleaned log file into the warehouse table at ``table``, once per file.

    Lines that cannot be loaded are written per file under ``errors``.
    """
    return load_order_log_warehouse(read_table(spark, root, "order_log_lines"), table, errors)
