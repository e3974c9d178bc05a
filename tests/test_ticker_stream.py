"""Live tickers fed with late and repeated trades, against the batch job."""
from pyspark.sql import functions as F

from tickforge.operators.bars import period_ticker
from tickforge.plans.features import unique_trades
from tickforge.session import scratch_path
from tickforge.sources.tables import SCHEMAS, read_table
from tickforge.streaming.streams import current_tickers, stream_tickers


def test_tickers_with_late_and_repeated_trades(spark, small):
    trades = read_table(spark, small, "trades")
    folder, store, checkpoint = (scratch_path(spark, n) for n in ("trades", "tickers", "ckpt"))
    # Each trade goes to one of four files at random and once more to the last one; two runs read two files each.
    spread = trades.withColumn("file", F.pmod(F.hash("exchange", "trade_id"), F.lit(4)))
    for i in range(4):
        part = spread.where(F.col("file") == i) if i < 3 else spread
        part.drop("file").coalesce(1).write.mode("append").parquet(folder)
        if i % 2:
            source = spark.readStream.schema(SCHEMAS["trades"]).option("maxFilesPerTrigger", 1).parquet(folder)
            stream_tickers(source, store, checkpoint).awaitTermination()
    got, want = current_tickers(spark, store), period_ticker(unique_trades(trades))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
