from oracle import assert_matches
from pyspark.sql import functions as F

from tickforge.plans import features as feat
from tickforge.plans import market_data


def test_book_features_match_reference_sql(spark, medium):
    df = market_data.book_features_job(spark, medium)
    assert_matches(df, feat.BOOK_FEATURES_SQL, medium, ["exchange", "symbol", "bucket_size", "timestamp"])


def test_trade_features_match_reference_sql(spark, medium):
    df = market_data.trade_features_job(spark, medium)
    assert_matches(df, feat.TRADE_FEATURES_SQL, medium, ["exchange", "symbol", "bucket_size", "timestamp"])


def test_metrics_small_case(spark):
    row = {"time": "2025-02-03 00:00:01", "exchange": "ftx", "symbol": "BTC-PERP"}
    for side in ("Bid", "Ask"):
        for i in range(20):
            row[f"{side}Price{i}"] = float("nan")
            row[f"{side}Size{i}"] = float("nan")
    row.update({"BidPrice0": 100.0, "BidSize0": 3.0, "BidPrice1": 99.0, "BidSize1": 1.0,
                "AskPrice0": 101.0, "AskSize0": 1.0, "AskPrice1": 102.0, "AskSize1": 5.0})
    df = spark.createDataFrame([row]).withColumn("time", F.to_timestamp("time"))
    m = feat.book_raw_to_intermediate(df).first()
    assert m.spread == 1.0 and m.midprice == 100.5
    assert m.bbo_imbalance == 0.75 and abs(m.book_imbalance - 0.4) < 1e-12
    assert m.symbol == "BTCUSDP"


def test_bucket_counts_add_up(spark, medium):
    df = market_data.book_features_job(spark, medium)
    n = spark.read.parquet(f"{medium}/book_snapshots.parquet").count()
    per_width = df.groupBy("bucket_size").agg(F.sum("count_events").alias("n")).collect()
    assert sorted(r.bucket_size for r in per_width) == ["10_second_bucketing", "30_second_bucketing",
                                                        "60_second_bucketing"]
    assert all(r.n == n for r in per_width)
