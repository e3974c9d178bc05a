"""Market-data jobs over a table folder: feature layer, raw archive, book queries.

Every ``*_job(spark, root)`` reads the desk tables under ``root`` and returns
the job's DataFrame; the DataFrame-level logic lives in ``tickforge.operators``
and ``tickforge.plans.features``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.operators import book as BK
from tickforge.operators import l3 as L3
from tickforge.plans import features as feat
from tickforge.plans import signals as SG
from tickforge.session import scratch_path
from tickforge.sources.tables import read_table


def book_raw_to_intermediate_job(spark: SparkSession, root: str, year: str = "25") -> DataFrame:
    """Write the per-message book metrics of the raw archive as the intermediate layer, and return it."""
    books, layer = read_table(spark, root, "book_snapshots"), scratch_path(spark, "intermediate")
    feat.load_intermediate(books, layer, "initial", year)
    rows = feat.book_raw_to_intermediate(books, year=year)
    return spark.read.schema(rows.schema).parquet(layer).select(*rows.columns)


def book_features_job(spark: SparkSession, root: str, year: str = "25") -> DataFrame:
    """Book features at 10, 30 and 60 second buckets, all widths in one aggregation."""
    inter = feat.book_raw_to_intermediate(read_table(spark, root, "book_snapshots"), year=year)
    return feat.book_features(inter)


def trade_features_job(spark: SparkSession, root: str, year: str = "25") -> DataFrame:
    """Trade features at 10, 30 and 60 second buckets."""
    return feat.trade_features(read_table(spark, root, "trades"), year=year)


def book_trade_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Book and trade features joined on instrument, width and bucket."""
    return feat.book_trade_features(book_features_job(spark, root), trade_features_job(spark, root))


# Book replay and the queries built on it.


def _deltas(spark, root):
    return read_table(spark, root, "book_deltas")


def _unique_trades(spark, root):
    return feat.unique_trades(read_table(spark, root, "trades"))


def l2_book_as_of_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every resting price level of every instrument as of ``as_of`` (default: end of data)."""
    return BK.book_as_of(_deltas(spark, root), as_of)


def bbo_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Best bid and offer after every book message."""
    return BK.bbo_series(_deltas(spark, root))


def quote_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Research quote metrics after every book message."""
    return BK.quote_metrics(_deltas(spark, root))


def classify_book_updates_job(spark: SparkSession, root: str) -> DataFrame:
    """Spread, top-of-book or depth label per book message, with the has-trade flag."""
    return BK.classify_book_updates(_deltas(spark, root),
                                    read_table(spark, root, "trades").select("exchange", "symbol", "seq"))


def sample_book_grid_job(spark: SparkSession, root: str, seconds: int = 1) -> DataFrame:
    """Top of book on a fixed grid of ``seconds``."""
    return BK.sample_grid(SG.book_bbo(_deltas(spark, root)), seconds)


def trades_with_quotes_job(spark: SparkSession, root: str) -> DataFrame:
    """Every trade with the prevailing best bid, ask and mid."""
    t = _unique_trades(spark, root).select("exchange", "symbol", "trade_id", "seq", "time", "price", "size", "side")
    q = BK.quotes_for_trades(t, _deltas(spark, root))
    return q.select("exchange", "symbol", "trade_id", "seq", "time", "price", "size", "side",
                    F.col("quote.best_bid").alias("best_bid"), F.col("quote.best_ask").alias("best_ask"),
                    ((F.col("quote.best_bid") + F.col("quote.best_ask")) / 2).alias("mid"))


def recent_trades_job(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The newest ``n`` trades per instrument (a per-group top-k)."""
    w = Window.partitionBy("exchange", "symbol").orderBy(F.col("time").desc(), F.col("seq").desc())
    t = _unique_trades(spark, root).withColumn("rank", F.row_number().over(w).cast("int"))
    return t.where(F.col("rank") <= n).select("exchange", "symbol", "rank", "trade_id", "time", "price", "size", "side")


def filter_session_job(spark: SparkSession, root: str, open_s: int = 9 * 3600 + 1800, close_s: int = 16 * 3600) -> DataFrame:
    """Trades inside the session judged by the running maximum time per instrument and UTC day.

    The running maximum is split by seq buckets (a skew-safe running max), so
    one busy instrument-day does not land in one task.
    """
    from tickforge.operators.scan import running_total

    # Rows that tie on seq are copies, so ordering by seq alone is enough.
    t = read_table(spark, root, "trades").withColumn("_day", F.to_date("time"))
    m = running_total(t, ["exchange", "symbol", "_day"], ["seq"], F.col("time"), BK.seq_bucket("seq"), "_m",
                      how="max")
    tod = (F.unix_micros("_m") % 86_400_000_000) / 1_000_000
    kept = m.withColumn("_tod", tod).where((F.col("_tod") >= open_s) & (F.col("_tod") < close_s))
    return kept.select(*read_table(spark, root, "trades").columns)


def flag_liquidations(trades: DataFrame, liquidations: DataFrame) -> DataFrame:
    """``trades`` (one per exchange and id) with whether their id is on their instrument-day's list.

    ``liquidations`` has ``exchange, symbol, day, trade_id``; repeats change nothing, and a
    venue without a list has no liquidations.
    """
    listed = liquidations.select("exchange", "symbol", "day", "trade_id").distinct().withColumn("_listed", F.lit(True))
    once = feat.unique_trades(trades).withColumn("day", F.to_date("time"))
    flagged = once.join(listed, ["exchange", "symbol", "day", "trade_id"], "left")
    return flagged.select("exchange", "trade_id", "symbol", "time", "price", "size", "side",
                          F.coalesce("_listed", F.lit(False)).alias("liquidation"))


def archive_rows(deltas: DataFrame, trades: DataFrame, depth: int = 20) -> DataFrame:
    """The top ``depth`` levels after every book message and every trade, interleaved by seq."""
    rows = BK.replay_book(deltas, depth=depth, trades=trades.select("exchange", "symbol", "seq", "time"), totals=False)
    return rows.select("exchange", "symbol", "seq", "kind", "time",
                       BK.zip_levels("bid_prices", "bid_sizes").alias("bids"),
                       BK.zip_levels("ask_prices", "ask_sizes").alias("asks"))


def write_raw_archive(rows: DataFrame, trades: DataFrame, root: str, depth: int = 20) -> DataFrame:
    """Write books (wide) and trades per kind/exchange/symbol/year/month/day; return per-day counts.

    Only instrument-days with rows are written (no empty folders), and a
    rerun replaces just the days it writes (dynamic partition overwrite).
    """
    books = rows.where(F.col("kind") == "book").select(
        "time", "exchange", "symbol",
        F.transform("bids", lambda x: x["price"]).alias("bid_prices"),
        F.transform("bids", lambda x: x["size"]).alias("bid_sizes"),
        F.transform("asks", lambda x: x["price"]).alias("ask_prices"),
        F.transform("asks", lambda x: x["size"]).alias("ask_sizes"))
    wide = BK.levels_to_wide(books, depth)
    parts = ["exchange", "symbol", "year", "month", "day"]
    def dated(df):
        return (df.withColumn("year", F.year("time")).withColumn("month", F.month("time"))
                .withColumn("day", F.dayofmonth("time")))

    wb = dated(wide)
    wt = dated(trades.select("time", "exchange", "symbol", "trade_id", "price", "size", "side", "liquidation"))
    for kind, df in (("book", wb), ("trade", wt)):
        (df.repartition(*parts).sortWithinPartitions(*parts, "time").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{root}/{kind}"))
    counts = wb.groupBy(*parts).agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("book")).unionByName(
        wt.groupBy(*parts).agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("trade")))
    return counts.withColumn("status", F.lit("ok"))


def archive_raw_books_job(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 levels after every book message and trade, per instrument."""
    return archive_rows(_deltas(spark, root), read_table(spark, root, "trades"))


def spread_change_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Spread changes per active minute with the mid two active minutes later."""
    return SG.spread_change_rate(_deltas(spark, root))


def midprice_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """10-second mid-price dataset with a 6-bucket-ahead target."""
    return SG.midprice_dataset(SG.book_bbo(_deltas(spark, root)))


def fit_midprice_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-instrument least-squares mid-price model."""
    return SG.fit_midprice(midprice_dataset_job(spark, root))


def evaluate_midprice_job(spark: SparkSession, root: str) -> DataFrame:
    """Test-set quality of the mid-price model."""
    ds = midprice_dataset_job(spark, root)
    return SG.evaluate_midprice(ds, SG.fit_midprice(ds))


def orderflow_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Decayed signed notional over the last ``n`` trades."""
    f = SG.orderflow(_unique_trades(spark, root), (n,))
    return f.select("exchange", "symbol", "trade_id", "time", F.col(f"flow_{n}").alias("flow"),
                    F.col(f"pos_flow_{n}").alias("pos_flow"), F.col(f"neg_flow_{n}").alias("neg_flow"))


def orderflow_on_grid_job(spark: SparkSession, root: str) -> DataFrame:
    """Order flow on a one-minute grid."""
    return SG.orderflow_on_grid(_unique_trades(spark, root))


def orderflow_hit_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Hit rate of the previous trade's flow sign, for 1, 2, 5 and 10 trades."""
    return SG.orderflow_hit_rate(_unique_trades(spark, root))


def _ticks(spark, root):
    return L3.l3_ticks(read_table(spark, root, "order_updates"))


def l3_orders_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Resting orders of the order-by-order book."""
    return L3.resting_orders(_ticks(spark, root), as_of)


def l3_queue_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Queue position of every resting order."""
    return L3.queue_positions(_ticks(spark, root), as_of)


def depth_ladder_job(spark: SparkSession, root: str, depth: int = 10) -> DataFrame:
    """Price ladder of the order-by-order book."""
    return L3.depth_ladder(L3.resting_orders(_ticks(spark, root)), depth)


def book_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Resting totals per side of the order-by-order book."""
    return L3.book_totals(L3.resting_orders(_ticks(spark, root)))


def tick_tape_job(spark: SparkSession, root: str) -> DataFrame:
    """Bid, ask and trade ticks in one tape."""
    return L3.tick_tape(_ticks(spark, root), read_table(spark, root, "fills"))


# Reference SQL (DuckDB) over trades: newest 100 trades per instrument.
RECENT_TRADES_SQL = """
WITH t AS (
  SELECT exchange, trade_id, arg_min(symbol, seq) AS symbol, arg_min(time, seq) AS time,
    arg_min(price, seq) AS price, arg_min(size, seq) AS size, arg_min(side, seq) AS side, min(seq) AS seq
  FROM trades GROUP BY exchange, trade_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY exchange, symbol ORDER BY time DESC, seq DESC) AS INTEGER) AS rank
  FROM t
)
SELECT exchange, symbol, rank, trade_id, time, price, size, side FROM r WHERE rank <= 100
"""
