import csv
import io

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickforge.plans import orderlog as ol

GOOD = "2025-02-03 10:00:00.000000,7,100.0,1.0,0.0,new,pending_new,1,1.0,BTCUSDT,Limit,GTC,,,ftx_market_maker"


def lines_df(spark, rows):
    return spark.createDataFrame([(f, i, l) for f, i, l in rows], "file string, line_no bigint, line string")


def test_widths_headers_rejects_and_nuls(spark):
    fields = GOOD.split(",")
    rows = [
        ("a.csv", 1, "2025-02-03 09:00:00.000000,orderid,price,size,fillqty,action,state,side,leavesqty,sym,ordtype,tif,execinst,rejreason,"),
        ("a.csv", 2, GOOD),
        ("a.csv", 3, ",".join(fields[:14])),
        ("a.csv", 4, ",".join(fields[:13])),
        ("a.csv", 5, ",".join(fields + ["extra"])),
        ("a.csv", 6, ",".join(fields[:12])),
        ("a.csv", 7, ",".join(fields + ["x", "y"])),
        ("a.csv", 8, GOOD.replace("new,pending_new", "reject,rejected")),
        ("a.csv", 9, GOOD.replace("BTCUSDT", "BTC\u0000USDT")),
        ("a.csv", 10, GOOD.replace("2025-02-03 10:00:00", "20250203T10:00:00")),
        ("a.csv", 11, GOOD.replace("2025-02-03 10:00:00.000000", "not a time")),
        ("a.csv", 12, GOOD.replace("BTCUSDT", '"BTC,USDT"')),
    ]
    df = lines_df(spark, rows)
    clean = {r.line_no: r for r in ol.clean_order_log(df).collect()}
    assert sorted(clean) == [2, 3, 4, 5, 9, 10, 12]
    assert clean[3].strategy == "ftx_market_maker" and clean[3].rejreason == ""
    assert clean[4].strategy == "ftx_market_maker" and clean[4].rejreason == ""
    assert clean[5].strategy == "ftx_market_maker"
    assert clean[9].sym == "BTCUSDT"
    assert str(clean[10].ts) == "2025-02-03 10:00:00"
    assert clean[12].sym == "BTC,USDT"
    quarantine = {r.line_no: (r.field_count, r.reason) for r in ol.quarantine_order_log(df).collect()}
    assert quarantine == {6: (12, "width"), 7: (17, "width"), 11: (15, "timestamp")}


def test_latency_pairs_use_last_occurrence_and_full_seconds(spark):
    base = GOOD.split(",")

    def line(ts, oid, action):
        f = list(base)
        f[0], f[1], f[5] = ts, str(oid), action
        return ",".join(f)

    rows = [("b.csv", 1, line("2025-02-03 10:00:00.000000", 1, "new")),
            ("b.csv", 2, line("2025-02-03 10:00:00.500000", 1, "new")),
            ("b.csv", 3, line("2025-02-03 10:00:01.700000", 1, "confirm_new")),
            ("b.csv", 4, line("2025-02-03 10:00:02.000000", -1, "new")),
            ("b.csv", 5, line("2025-02-03 10:00:03.000000", -1, "confirm_new"))]
    lat = ol.order_latencies(ol.clean_order_log(lines_df(spark, rows))).collect()
    assert [(r.orderid, r.from_state, r.to_state, r.delta_us) for r in lat] == [(1, "new", "confirm_new", 1200000)]


def test_report_percentiles_match_numpy(spark):
    base = GOOD.split(",")
    rows, n = [], 0
    for oid, d in enumerate([100, 200, 400, 1000], start=1):
        for action, off in (("new", 0), ("confirm_new", d)):
            f = list(base)
            f[0] = (pd.Timestamp("2025-02-03 10:00:00") + pd.Timedelta(microseconds=oid * 10_000_000 + off)).strftime("%Y-%m-%d %H:%M:%S.%f")
            f[1], f[5] = str(oid), action
            n += 1
            rows.append(("c.csv", n, ",".join(f)))
    rep = ol.latency_report(ol.clean_order_log(lines_df(spark, rows)))
    r = rep.where((F.col("from_state") == "new") & (F.col("to_state") == "confirm_new")).first()
    assert r["count"] == 4 and r["average"] == 425.0
    assert [r.percentile_10, r.percentile_50, r.percentile_90, r.percentile_99, r.percentile_99_99] == [130.0, 300.0, 820.0, 982.0, 1000.0]
    empty = rep.where(F.col("to_state") == "fill").first()
    assert empty["count"] == 0 and empty["average"] == 0.0


def _brute_clean(pdf):
    out = []
    for r in pdf.itertuples():
        text = r.line.replace("\x00", "")
        if "reject" in text:
            continue
        f = next(csv.reader(io.StringIO(text)))
        if len(f) > 1 and f[1] == "orderid":
            continue
        if len(f) not in (13, 14, 15, 16):
            continue
        ts = f[0]
        if len(ts) > 9 and ts[8] == "T" and ts[:8].isdigit():
            ts = f"{ts[:4]}-{ts[4:6]}-{ts[6:8]} {ts[9:]}"
        try:
            t = pd.Timestamp(pd.to_datetime(ts, format="%Y-%m-%d %H:%M:%S.%f"))
        except Exception:
            continue
        oid = int(f[1]) if f[1] not in ("",) else None
        out.append((r.file, r.line_no, t, oid, f[5]))
    return pd.DataFrame(out, columns=["file", "line_no", "ts", "orderid", "action"])


def test_latencies_against_brute_force(spark, medium):
    lines = spark.read.parquet(f"{medium}/order_log_lines.parquet")
    got = ol.order_latencies(ol.clean_order_log(lines)).toPandas()
    clean = _brute_clean(lines.toPandas()).sort_values(["file", "line_no"])
    exp = []
    for (f, oid), g in clean[clean.orderid.notna() & (clean.orderid != -1)].groupby(["file", "orderid"]):
        last = {a: t for a, t in zip(g.action, g.ts)}
        for a, b in ol.PAIRS:
            if a in last and b in last:
                exp.append((f, int(oid), a, b, int((last[b] - last[a]) / pd.Timedelta(microseconds=1))))
    exp = sorted(exp)
    got_rows = sorted((r.file, int(r.orderid), r.from_state, r.to_state, int(r.delta_us)) for r in got.itertuples())
    assert got_rows == exp
    assert len(exp) > 0
