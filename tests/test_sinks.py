import os

from pyspark.sql import functions as F
from tickforge.plans import features as feat
from tickforge.plans import market_data as MD
from tickforge.plans import orderlog as OL
from tickforge.sources.tables import read_table


def test_raw_archive_layout_and_day_rerun(spark, small, scratch):
    d, t = read_table(spark, small, "book_deltas"), read_table(spark, small, "trades")
    rows = MD.archive_rows(d, t)
    counts = MD.write_raw_archive(rows, t, scratch).collect()
    assert {r.kind for r in counts} == {"book", "trade"} and all(r.rows > 0 for r in counts)
    books = spark.read.parquet(f"{scratch}/book")
    assert {"BidPrice0", "AskSize19", "exchange", "symbol", "year", "month", "day"} <= set(books.columns)
    n_books = books.count()
    assert n_books == rows.where("kind = 'book'").count()
    day = sorted({(r.year, r.month, r.day) for r in counts})[0]
    untouched = [f for f in os.listdir(f"{scratch}/book") if f.startswith("exchange=")]
    before = {p: os.path.getmtime(os.path.join(dp, p)) for dp, _, fs in os.walk(f"{scratch}/book") for p in fs
              if f"day={day[2]}" not in dp}
    one_day = rows.where((F.year("time") == day[0]) & (F.month("time") == day[1]) & (F.dayofmonth("time") == day[2]))
    MD.write_raw_archive(one_day, t.where(F.dayofmonth("time") == day[2]), scratch)
    after = {p: os.path.getmtime(os.path.join(dp, p)) for dp, _, fs in os.walk(f"{scratch}/book") for p in fs
             if f"day={day[2]}" not in dp}
    assert untouched and before == after
    assert spark.read.parquet(f"{scratch}/book").count() == n_books


def test_warehouse_and_latency_tables_load_each_file_once(spark, small, scratch):
    lines = read_table(spark, small, "order_log_lines")
    table, errors = f"{scratch}/wh", f"{scratch}/err"
    first = OL.load_order_log_warehouse(lines, table, errors).count()
    again = OL.load_order_log_warehouse(lines, table, errors).count()
    assert first == again == OL.clean_order_log(lines).count()
    report = OL.latency_report(OL.clean_order_log(lines))
    OL.append_latency_report(report, f"{scratch}/lat")
    OL.append_latency_report(report, f"{scratch}/lat")
    assert spark.read.parquet(f"{scratch}/lat").count() == report.count()


def test_scans_read_only_the_columns_they_use(spark, small):
    plan = MD.trade_features_job(spark, small)._jdf.queryExecution().executedPlan().toString()
    schema = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert schema and all("liquidation" in s and "trade_id" in s for s in schema)
    assert not any("local_time" in s for s in schema)
    plan = feat.book_features(feat.book_raw_to_intermediate(read_table(spark, small, "book_snapshots"),
                                                            since=None))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan


def _files(folder):
    """Data files below ``folder`` with the time they were written."""
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(folder) for f in fs if f.startswith("part-")}


def test_layers_replace_only_the_days_they_touch(spark, small, scratch):
    books, trades = read_table(spark, small, "book_snapshots"), read_table(spark, small, "trades")
    early = F.dayofmonth("time") < 10
    intermediate, features = f"{scratch}/intermediate", f"{scratch}/features"
    feat.load_intermediate(books.where(early), intermediate, "initial")
    feat.load_trade_features(trades.where(early), features, widths=[60])
    before = _files(scratch)
    start = feat.load_intermediate(books, intermediate, "delta")
    feat.load_trade_features(trades.where(~early), features, widths=[60])
    old = lambda path: "/features/" in path or int(path.split("day=")[1].split("/")[0]) < start.day
    after = _files(scratch)
    assert start.year == 2025 and all(after.get(f) == t for f, t in before.items() if old(f))
    rows = lambda df: sorted(map(str, df.select(*sorted(df.columns)).collect()))
    assert rows(spark.read.parquet(intermediate)) == rows(feat.book_raw_to_intermediate(books))
    assert rows(spark.read.parquet(features)) == rows(feat.trade_features(trades, [60]))


def test_clean_logs_and_quarantine_per_file(spark, small, scratch):
    lines = read_table(spark, small, "order_log_lines")
    clean, rejected = OL.clean_order_log(lines), OL.quarantine_order_log(lines)
    OL.write_clean_logs(clean, f"{scratch}/clean")
    OL.write_quarantine(rejected, f"{scratch}/bad")
    before = _files(scratch)
    one = clean.first()["file"]
    OL.write_clean_logs(clean.where(F.col("file") == one), f"{scratch}/clean")
    after = _files(scratch)
    changed = {f for f in before if f not in after}
    assert changed and all(one.split("/")[-1] in f for f in changed)
    assert spark.read.option("header", True).csv(f"{scratch}/clean").count() == clean.count()
    assert spark.read.parquet(f"{scratch}/bad").count() == rejected.count()
