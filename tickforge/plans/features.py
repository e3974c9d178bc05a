"""Book and trade features: raw archive to per-row metrics to time buckets.

The feature layer is the desk's main research input.  Per-message book
metrics (spread, mid, top-of-book and full-depth imbalance) are bucketed at
several widths in **one** aggregation: rows are exploded once per width, so
the map-side partial aggregate reduces all widths in a single pass over the
input and a single shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.symbols import house_symbol
from tickforge.sources.lake import read_layer, write_layer

WIDTHS = (10, 30, 60)
INITIAL_START = dt.datetime(2019, 1, 1)
METRICS = ("spread", "midprice", "bbo_imbalance", "book_imbalance")


def _present(c: str) -> Column:
    """A book cell with NaN read as missing."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def bucket_label(width: int) -> str:
    return f"{width}_second_bucketing"


def bucket_start(ts: Column, width: Column | int) -> Column:
    """Start of the UTC bucket of ``width`` seconds holding ``ts``: floor(epoch / w) * w."""
    w = width if isinstance(width, Column) else F.lit(width)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(F.floor(micros / (w * 1_000_000)).cast("long") * w * 1_000_000)


def with_date_parts(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return (df.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))
            .withColumn("day", F.dayofmonth(ts)))


def book_metrics(books: DataFrame, depth: int = 20) -> DataFrame:
    """Per-row spread, mid and imbalances of a wide book table (NaN counts as missing).

    Missing operands or a zero denominator give NULL; for the full-depth
    imbalance missing levels weigh 0.
    """
    bid0, ask0 = _present("BidPrice0"), _present("AskPrice0")
    bs0, as0 = _present("BidSize0"), _present("AskSize0")
    bid_sum = sum((F.coalesce(_present(f"BidSize{i}"), F.lit(0.0)) for i in range(depth)), F.lit(0.0))
    ask_sum = sum((F.coalesce(_present(f"AskSize{i}"), F.lit(0.0)) for i in range(depth)), F.lit(0.0))
    return books.select(
        "exchange", "symbol", F.col("time").alias("timestamp"),
        (ask0 - bid0).alias("spread"),
        ((ask0 + bid0) / 2).alias("midprice"),
        F.try_divide(bs0, bs0 + as0).alias("bbo_imbalance"),
        F.when(bid_sum + ask_sum != 0, bid_sum / (bid_sum + ask_sum)).alias("book_imbalance"),
    )


def book_raw_to_intermediate(books: DataFrame, year: str = "25", since=INITIAL_START,
                             convert: bool = True) -> DataFrame:
    """Intermediate layer: one metrics row per raw book row since ``since``."""
    rows = books.where(F.col("time") >= F.lit(since).cast("timestamp")) if since is not None else books
    m = book_metrics(rows)
    if convert:
        m = m.withColumn("symbol", house_symbol(F.col("symbol"), year))
    return with_date_parts(m)


def _explode_widths(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    w = F.explode(F.array(*[F.lit(x) for x in widths])).alias("_w")
    return df.select("*", w).select(
        "*", F.concat(F.col("_w").cast("string"), F.lit("_second_bucketing")).alias("bucket_size"),
        bucket_start(F.col("timestamp"), F.col("_w")).alias("_bucket")).drop("timestamp")


def book_features(intermediate: DataFrame, widths: Sequence[int] = WIDTHS) -> DataFrame:
    """Feature layer: count, mean and sample deviation of every metric per bucket and width."""
    x = _explode_widths(intermediate.select("exchange", "symbol", "timestamp", *METRICS), widths)
    aggs = [F.count(F.lit(1)).alias("count_events")]
    for m in METRICS:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_std")]
    out = x.groupBy("exchange", "symbol", "bucket_size", F.col("_bucket").alias("timestamp")).agg(*aggs)
    return with_date_parts(out)


def unique_trades(trades: DataFrame) -> DataFrame:
    """One row per (exchange, trade_id): replays and copies collapse to the lowest seq."""
    cols = [c for c in trades.columns if c not in ("exchange", "trade_id")]
    first = trades.groupBy("exchange", "trade_id").agg(
        F.min_by(F.struct(*cols), F.col("seq")).alias("t"))
    return first.select("exchange", "trade_id", *[F.col(f"t.{c}").alias(c) for c in cols]) \
        .select(*trades.columns)


def trade_features(trades: DataFrame, widths: Sequence[int] = WIDTHS, year: str = "25") -> DataFrame:
    """Trade feature layer per bucket and width (a trade counts once per exchange and id)."""
    t = unique_trades(trades).select(
        "exchange", house_symbol(F.col("symbol"), year).alias("symbol"), F.col("time").alias("timestamp"),
        "price", "size", F.col("liquidation").cast("int").alias("liq"),
        F.col("liquidation").alias("liquidation"),
        F.when(F.col("side") == "buy", 0).otherwise(1).alias("side_code"))
    x = _explode_widths(t, widths)
    out = x.groupBy("exchange", "symbol", "bucket_size", F.col("_bucket").alias("timestamp")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.avg("price").alias("price_mean"), F.stddev_samp("price").alias("price_std"),
        F.avg("size").alias("size_mean"), F.stddev_samp("size").alias("size_std"),
        F.sum("size").alias("size_sum"),
        F.avg("liq").alias("liquidation_mean"), F.stddev_samp("liq").alias("liquidation_std"),
        F.count_if(F.col("liquidation")).alias("liquidation_count"),
        F.avg("side_code").alias("side_mean"),
        F.count_if(F.col("side_code") == 0).alias("buy_side_count"),
        F.count_if(F.col("side_code") == 1).alias("ask_side_count"))
    return with_date_parts(out)


def book_trade_features(book_feats: DataFrame, trade_feats: DataFrame) -> DataFrame:
    """Book and trade features side by side on (exchange, symbol, bucket_size, timestamp)."""
    key = ["exchange", "symbol", "bucket_size", "timestamp"]
    b = book_feats.select(*key, "count_events", "midprice_mean", "spread_mean", "book_imbalance_mean")
    t = trade_feats.select(*key, "trade_count", "price_mean", "size_sum", "side_mean")
    return b.join(t, key, "full_outer")


FEATURE_PARTITIONS = ["exchange", "symbol", "bucket_size", "year", "month", "day"]
INTERMEDIATE_PARTITIONS = ["exchange", "symbol", "year", "month", "day"]


def incremental_start(layer: DataFrame | None, mode: str = "delta") -> dt.datetime:
    """Where the next load must start.

    ``initial`` starts at 2019-01-01.  ``delta`` takes each instrument's latest
    timestamp in the layer, the minimum of those, floors it to midnight and
    steps back one day, so whole day partitions are recomputed.  Only one
    scalar comes back to the driver.
    """
    if mode == "initial" or layer is None:
        return INITIAL_START
    frame = incremental_start_frame(layer.sparkSession, layer, mode)
    text = frame.select(F.date_format("start", "yyyy-MM-dd HH:mm:ss").alias("s")).first()["s"]
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def incremental_start_frame(spark: SparkSession, layer: DataFrame | None, mode: str = "delta") -> DataFrame:
    """The load start as a one-row DataFrame (mode, start)."""
    if mode == "initial" or layer is None:
        start = F.lit(INITIAL_START).cast("timestamp")
        return spark.range(1).select(F.lit(mode).alias("mode"), start.alias("start"))
    latest = layer.groupBy("exchange", "symbol").agg(F.max("timestamp").alias("t")).agg(F.min("t").alias("t"))
    start = F.coalesce(F.date_sub(F.to_date("t"), 1).cast("timestamp"), F.lit(INITIAL_START).cast("timestamp"))
    return latest.select(F.lit(mode).alias("mode"), start.alias("start"))


def load_book_features(spark: SparkSession, books: DataFrame, layer_path: str, mode: str = "delta",
                       widths: Sequence[int] = WIDTHS, year: str = "25", layer_schema: str | None = None) -> dt.datetime:
    """Run the book feature job into ``layer_path`` and return the start it used.

    A delta load reads only the partitions from the start day on, recomputes
    every bucket from book rows at or after the start and overwrites just the
    day partitions it touches (dynamic partition overwrite).  Earlier files
    are not rewritten.
    """
    layer = read_layer(spark, layer_path, schema=layer_schema) if mode == "delta" else None
    start = incremental_start(layer, mode)
    inter = book_raw_to_intermediate(books, year=year, since=start)
    feats = book_features(inter, widths)
    write_layer(feats, layer_path, FEATURE_PARTITIONS)
    return start


def load_intermediate(books: DataFrame, layer_path: str, mode: str = "delta", year: str = "25",
                      layer_schema: str | None = None) -> dt.datetime:
    """Write the per-message metrics from the load start on, replacing only the days they touch; returns the start."""
    layer = read_layer(books.sparkSession, layer_path, schema=layer_schema) if mode == "delta" else None
    start = incremental_start(layer, mode)
    write_layer(book_raw_to_intermediate(books, year=year, since=start), layer_path, INTERMEDIATE_PARTITIONS)
    return start


def load_trade_features(trades: DataFrame, layer_path: str, widths: Sequence[int] = WIDTHS, year: str = "25") -> None:
    """Write the trade features of the days in ``trades``, which must be whole, and leave all other days alone."""
    write_layer(trade_features(trades, widths, year), layer_path, FEATURE_PARTITIONS)


def _sql_present(c: str) -> str:
    # Some NaN bit patterns escape isnan() in DuckDB; the text form catches all.
    return f'CASE WHEN lower(CAST("{c}" AS VARCHAR)) LIKE \'%nan%\' THEN NULL ELSE "{c}" END'


def _sql_house_symbol(c: str = "symbol", year: str = "25") -> str:
    mm = f"TRY_CAST(substr({c}, length({c}) - 3, 2) AS INTEGER)"
    return (f"CASE WHEN regexp_matches({c}, '^[^-]+-PERP$') "
            f"THEN regexp_extract({c}, '^([^-]+)-PERP$', 1) || 'USDP' "
            f"WHEN regexp_matches({c}, '^[^-]+-[0-9]{{4}}$') AND {mm} BETWEEN 1 AND 12 "
            f"THEN regexp_extract({c}, '^([^-]+)-', 1) || substr('FGHJKMNQUVXZ', {mm}, 1) || '{year}' "
            f"ELSE {c} END")


def _book_features_sql(depth: int = 20) -> str:
    bid_sum = " + ".join(f"coalesce({_sql_present(f'BidSize{i}')}, 0)" for i in range(depth))
    ask_sum = " + ".join(f"coalesce({_sql_present(f'AskSize{i}')}, 0)" for i in range(depth))
    bid0, ask0 = _sql_present("BidPrice0"), _sql_present("AskPrice0")
    bs0, as0 = _sql_present("BidSize0"), _sql_present("AskSize0")
    stats = ",\n  ".join(f"avg({m}) AS {m}_mean, stddev_samp({m}) AS {m}_std" for m in METRICS)
    return f"""
WITH m AS (
  SELECT exchange, {_sql_house_symbol()} AS symbol, time AS ts,
    {ask0} - {bid0} AS spread,
    ({ask0} + {bid0}) / 2 AS midprice,
    CASE WHEN {bs0} + {as0} <> 0 THEN {bs0} / ({bs0} + {as0}) END AS bbo_imbalance,
    CASE WHEN ({bid_sum}) + ({ask_sum}) <> 0 THEN ({bid_sum}) / (({bid_sum}) + ({ask_sum})) END AS book_imbalance
  FROM book_snapshots
), x AS (
  SELECT m.*, w.w, make_timestamp(CAST(floor(epoch_us(ts) / (w.w * 1000000)) AS BIGINT) * w.w * 1000000) AS b
  FROM m CROSS JOIN (VALUES (10), (30), (60)) AS w(w)
)
SELECT exchange, symbol, CAST(w AS VARCHAR) || '_second_bucketing' AS bucket_size, b AS timestamp,
  count(*) AS count_events,
  {stats},
  year(b) AS year, month(b) AS month, day(b) AS day
FROM x GROUP BY exchange, symbol, w, b
"""


# Reference SQL (DuckDB) for the book feature layer, over a view named book_snapshots.
BOOK_FEATURES_SQL = _book_features_sql()

# Reference SQL (DuckDB) for the trade feature layer, over a view named trades.
TRADE_FEATURES_SQL = f"""
WITH t AS (
  SELECT exchange, trade_id, arg_min(symbol, seq) AS symbol, arg_min(time, seq) AS ts,
    arg_min(price, seq) AS price, arg_min(size, seq) AS size, arg_min(side, seq) AS side,
    arg_min(liquidation, seq) AS liquidation
  FROM trades GROUP BY exchange, trade_id
), x AS (
  SELECT exchange, {_sql_house_symbol()} AS symbol, price, size, side, liquidation, w.w,
    make_timestamp(CAST(floor(epoch_us(ts) / (w.w * 1000000)) AS BIGINT) * w.w * 1000000) AS b
  FROM t CROSS JOIN (VALUES (10), (30), (60)) AS w(w)
)
SELECT exchange, symbol, CAST(w AS VARCHAR) || '_second_bucketing' AS bucket_size, b AS timestamp,
  count(*) AS trade_count, avg(price) AS price_mean, stddev_samp(price) AS price_std,
  avg(size) AS size_mean, stddev_samp(size) AS size_std, sum(size) AS size_sum,
  avg(CAST(liquidation AS INTEGER)) AS liquidation_mean,
  stddev_samp(CAST(liquidation AS INTEGER)) AS liquidation_std,
  count(*) FILTER (WHERE liquidation) AS liquidation_count,
  avg(CASE WHEN side = 'buy' THEN 0 ELSE 1 END) AS side_mean,
  count(*) FILTER (WHERE side = 'buy') AS buy_side_count,
  count(*) FILTER (WHERE side IS DISTINCT FROM 'buy') AS ask_side_count,
  year(b) AS year, month(b) AS month, day(b) AS day
FROM x GROUP BY exchange, symbol, w, b
"""
