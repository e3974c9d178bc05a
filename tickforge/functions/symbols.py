"""Instrument-name conversions as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Futures month codes, January to December.
MONTH_CODES = "FGHJKMNQUVXZ"


def month_letter(month: Column) -> Column:
    """Month code letter for an integer month 1-12 (NULL outside)."""
    return F.when(month.between(1, 12), F.substring(F.lit(MONTH_CODES), month, 1))


def house_symbol(name: Column, year: str = "25") -> Column:
    """Feature-layer symbol of a venue name.

    ``X-PERP`` becomes ``XUSDP``; ``X-MMDD`` becomes X, the month code and the
    two-digit year; anything else passes unchanged.
    """
    perp = F.regexp_extract(name, r"^([^-]+)-PERP$", 1)
    base = F.regexp_extract(name, r"^([^-]+)-(\d{2})(\d{2})$", 1)
    month = F.regexp_extract(name, r"^([^-]+)-(\d{2})(\d{2})$", 2)
    dated = F.concat(base, month_letter(month.cast("int")), F.lit(year))
    return (F.when(name.rlike(r"^[^-]+-PERP$"), F.concat(perp, F.lit("USDP")))
            .when(name.rlike(r"^[^-]+-\d{4}$") & dated.isNotNull(), dated)
            .otherwise(name))


def convert_symbols(markets: DataFrame, year: str = "25") -> DataFrame:
    """One row per market: trimmed venue name and its house symbol."""
    name = F.trim(F.col("name"))
    return markets.select(name.alias("name"), house_symbol(name, year).alias("symbol"))


def contract_calendar(spark: SparkSession, years=(2024, 2025, 2026), as_of_year: int = 2025) -> DataFrame:
    """Quarterly/monthly contract calendar: last Friday and last Monday of every month.

    Each date gets a venue suffix (``-MMDD`` in ``as_of_year``, else ``-YYYYMMDD``)
    and a house code (month letter plus two-digit year).  ``ordinal`` gives the
    mapping priority: by year, month, Friday before Monday.
    """
    months = spark.range(len(years) * 12).select(
        (F.lit(min(years)) + (F.col("id") / 12).cast("int")).alias("year"),
        ((F.col("id") % 12) + 1).cast("int").alias("month"))
    months = months.where(F.col("year").isin(list(years)))
    first = F.make_date("year", "month", F.lit(1))
    last = F.last_day(first)
    rows = months.select(
        "year", "month",
        F.array(
            F.struct(F.lit(0).alias("k"), F.next_day(F.date_sub(last, 7), "Fri").alias("d")),
            F.struct(F.lit(1).alias("k"), F.next_day(F.date_sub(last, 7), "Mon").alias("d")),
        ).alias("days"))
    rows = rows.select("year", "month", F.explode("days").alias("x")).select(
        "year", "month", F.col("x.k").alias("weekday_rank"), F.col("x.d").alias("date"))
    suffix = F.when(F.col("year") == as_of_year, F.concat(F.lit("-"), F.date_format("date", "MMdd"))) \
        .otherwise(F.concat(F.lit("-"), F.date_format("date", "yyyyMMdd")))
    code = F.concat(month_letter(F.col("month")), F.lpad((F.col("year") % 100).cast("string"), 2, "0"))
    return rows.select(
        "date", suffix.alias("suffix"), code.alias("code"),
        (F.col("year") * 100 + F.col("month") * 2 + F.col("weekday_rank")).alias("ordinal"))


def map_instruments(markets: DataFrame, calendar: DataFrame) -> DataFrame:
    """House instrument name for each venue market name.

    The first mapping whose suffix occurs in the name replaces it: ``-PERP`` to
    ``USDP`` first, then the calendar in order.  No match gives ``''``; spot
    names with ``_`` drop it.  The calendar is a few hundred rows and is
    broadcast.
    """
    spark = markets.sparkSession
    perp = spark.createDataFrame([("-PERP", "USDP", -1)], "suffix string, code string, ordinal int")
    mappings = perp.unionByName(calendar.select("suffix", "code", "ordinal"))
    names = markets.select(F.trim("name").alias("name")).distinct()
    hits = names.join(F.broadcast(mappings), F.col("name").contains(F.col("suffix")), "left")
    best = hits.groupBy("name").agg(
        F.min_by(F.struct("suffix", "code"), F.col("ordinal")).alias("m"))
    mapped = F.when(F.col("m.suffix").isNotNull(),
                    F.replace(F.col("name"), F.col("m.suffix"), F.col("m.code")))
    spot = F.when(F.col("name").contains("_"), F.replace(F.col("name"), F.lit("_"), F.lit("")))
    return best.select("name", F.coalesce(spot, mapped, F.lit("")).alias("instrument"))
