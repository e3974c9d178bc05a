"""Headed CSV book files (one per exchange and symbol) to the wide book layout.

Column names like ``asks[0].price`` lose ``.``, ``[`` and ``]`` on read
(``asks0price``); price/amount pairs then map to ``AskPrice0``/``AskSize0``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.session import configure


def clean_name(name: str) -> str:
    return re.sub(r"[.\[\]]", "", name)


def read_book_csv(spark: SparkSession, path: str, exchange: str) -> DataFrame:
    """Read headed book CSV under ``path``, clean the column names and add ``exchange``."""
    configure(spark)
    raw = spark.read.option("header", True).csv(path)
    df = raw.toDF(*[clean_name(c) for c in raw.columns])
    return df.withColumn("exchange", F.lit(exchange))


def csv_to_wide(df: DataFrame, depth: int = 20) -> DataFrame:
    """Typed wide book rows (``time, exchange, symbol, BidPrice0 ...``) from cleaned CSV columns."""
    cols = [F.col("timestamp").cast("timestamp").alias("time"), "exchange", "symbol"]
    for side, src in (("Bid", "bids"), ("Ask", "asks")):
        for i in range(depth):
            for kind, name in (("price", "Price"), ("amount", "Size")):
                c = f"{src}{i}{kind}"
                value = F.col(c).try_cast("double") if c in df.columns else F.lit(None).cast("double")
                cols.append(value.alias(f"{side}{name}{i}"))
    return df.select(*cols)
