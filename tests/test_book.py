import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickforge.operators import book as BK
from tickforge.sources.tables import SCHEMAS, read_table

DELTA = SCHEMAS["book_deltas"]


def deltas(spark, rows):
    """Rows: (seq, entry, is_snapshot, side, price, size) on one instrument."""
    t = dt.datetime(2025, 2, 3)
    full = [("ftx", "BTC-PERP", s, e, t + dt.timedelta(seconds=i), t + dt.timedelta(seconds=i), snap, side, p, z)
            for i, (s, e, snap, side, p, z) in enumerate(rows)]
    return spark.createDataFrame(full, DELTA)


def brute_bbo(pdf):
    out = []
    for (ex, sym), g in pdf.sort_values(["exchange", "symbol", "seq", "entry"]).groupby(["exchange", "symbol"]):
        bids, asks, last, cur = {}, {}, None, None

        def snap():
            bb = max(bids) if bids else None
            ba = min(asks) if asks else None
            return (ex, sym, cur, bb, bids.get(bb), ba, asks.get(ba))
        for r in g.itertuples():
            if r.seq != cur:
                if cur is not None:
                    out.append(snap())
                cur = r.seq
                if r.is_snapshot:
                    bids.clear()
                    asks.clear()
            if (r.seq, r.entry) == last:
                continue
            last = (r.seq, r.entry)
            if r.side not in ("bid", "ask"):
                continue
            book = bids if r.side == "bid" else asks
            if r.size == 0:
                book.pop(r.price, None)
            else:
                book[r.price] = r.size
        out.append(snap())
    return {(e, s, q): v for e, s, q, *v in out}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_replay_matches_brute_force(spark, data_dir, folder):
    d = read_table(spark, os.path.join(data_dir, folder), "book_deltas")
    got = {(r.exchange, r.symbol, r.seq): [r.best_bid, r.best_bid_size, r.best_ask, r.best_ask_size]
           for r in BK.bbo_series(d).collect()}
    exp = brute_bbo(d.toPandas())
    assert got.keys() == exp.keys()
    for k in exp:
        assert [None if pd.isna(x) else x for x in exp[k]] == got[k], k


def test_last_replay_state_equals_book_as_of(spark, small):
    d = read_table(spark, small, "book_deltas")
    full = BK.replay_book(d, depth=1000)
    last = full.groupBy("exchange", "symbol").agg(F.max_by(F.struct("bid_prices", "bid_sizes", "ask_prices", "ask_sizes"), "seq").alias("s"))
    replayed = set()
    for r in last.collect():
        for p, z in zip(r.s.bid_prices, r.s.bid_sizes):
            replayed.add((r.exchange, r.symbol, "bid", p, z))
        for p, z in zip(r.s.ask_prices, r.s.ask_sizes):
            replayed.add((r.exchange, r.symbol, "ask", p, z))
    as_of = {(r.exchange, r.symbol, r.side, r.price, r.size) for r in BK.book_as_of(d).collect()}
    assert replayed == as_of


def test_snapshot_clears_and_delete_of_absent_level(spark):
    d = deltas(spark, [(1, 0, True, "bid", 100.0, 3.0), (2, 0, False, "bid", 100.0, 0.0),
                       (3, 0, False, "bid", 99.0, 2.0), (4, 0, False, "ask", 105.0, 0.0),
                       (5, 0, True, "ask", 101.0, 1.0)])
    rows = {r.seq: r for r in BK.bbo_series(d).collect()}
    assert rows[1].best_bid == 100.0 and rows[2].best_bid is None
    assert rows[3].best_bid == 99.0 and rows[4].best_bid == 99.0 and rows[4].best_ask is None
    assert rows[5].best_bid is None and rows[5].best_ask == 101.0
    levels = BK.book_as_of(d).collect()
    assert [(r.side, r.price, r.size, r.level) for r in levels] == [("ask", 101.0, 1.0, 0)]


def test_prices_compare_numerically(spark):
    d = deltas(spark, [(1, 0, True, "bid", 9999.5, 1.0), (1, 1, True, "bid", 10000.0, 2.0)])
    assert BK.bbo_series(d).first().best_bid == 10000.0


def test_classify_and_trades_between_messages(spark):
    d = deltas(spark, [(10, 0, True, "bid", 100.0, 1.0), (10, 1, True, "ask", 101.0, 1.0),
                       (20, 0, False, "bid", 100.0, 2.0), (30, 0, False, "bid", 98.0, 5.0),
                       (40, 0, False, "ask", 100.5, 1.0)])
    trades = spark.createDataFrame([("ftx", "BTC-PERP", 25)], "exchange string, symbol string, seq bigint")
    labels = {r.seq: (r.update, r.has_trade)
              for r in BK.classify_book_updates(d, trades).collect()}
    assert labels == {10: ("spread", False), 20: ("bbo", False), 30: ("depth", True), 40: ("spread", False)}


def test_trades_meet_the_prevailing_quote(spark, medium):
    from tickforge.plans import market_data as MD
    got = MD.trades_with_quotes_job(spark, medium).toPandas()
    bbo = BK.bbo_series(read_table(spark, medium, "book_deltas")).toPandas().sort_values("seq")
    t = got[["exchange", "symbol", "trade_id", "seq"]].sort_values("seq")
    exp = pd.merge_asof(t, bbo[["exchange", "symbol", "seq", "best_bid", "best_ask"]], on="seq",
                        by=["exchange", "symbol"], allow_exact_matches=False)
    m = exp.merge(got, on=["exchange", "trade_id"], suffixes=("_e", ""))
    assert len(m) == len(got) > 0
    assert ((m.best_bid_e.fillna(-1) == m.best_bid.fillna(-1)) & (m.best_ask_e.fillna(-1) == m.best_ask.fillna(-1))).all()


def test_archive_rows_interleave_books_and_trades(spark, small):
    from tickforge.plans import market_data as MD
    d = read_table(spark, small, "book_deltas")
    t = read_table(spark, small, "trades")
    rows = MD.archive_rows(d, t)
    n_books = d.select("exchange", "symbol", "seq").distinct().count()
    n_trades = t.select("exchange", "symbol", "seq").distinct().count()
    assert rows.where("kind = 'book'").count() == n_books
    assert rows.where("kind = 'trade'").count() == n_trades
    assert rows.where("size(bids) > 20 OR size(asks) > 20").count() == 0


def test_session_filter_uses_running_maximum(spark, medium):
    from tickforge.plans import market_data as MD
    got = sorted(map(tuple, MD.filter_session_job(spark, medium).select("seq", "trade_id").collect()))
    p = read_table(spark, medium, "trades").toPandas()
    p["day"] = p.time.dt.date
    p = p.sort_values("seq")
    p["m"] = p.groupby(["exchange", "symbol", "day"]).time.cummax()
    tod = (p.m - p.m.dt.normalize()).dt.total_seconds()
    exp = sorted(map(tuple, p[(tod >= 9.5 * 3600) & (tod < 16 * 3600)][["seq", "trade_id"]].to_numpy().tolist()))
    assert got == exp and len(got) > 0


def test_spread_change_rate_like_plain_walk(spark, medium):
    from tickforge.plans import market_data as MD
    from tickforge.plans.signals import book_bbo
    last, minutes = {}, {}
    for r in book_bbo(read_table(spark, medium, "book_deltas")).orderBy("exchange", "symbol", "seq").collect():
        key, (bid, ask) = (r["exchange"], r["symbol"]), (r["best_bid"], r["best_ask"])
        spread = None if bid is None or ask is None else ask - bid
        if key not in last or last[key] != spread:
            mid = None if spread is None else (bid + ask) / 2
            minutes.setdefault(key, {}).setdefault(r["local_time"].replace(second=0, microsecond=0), []).append(mid)
        last[key] = spread
    want = []
    for key, found in minutes.items():
        firsts = [mids[0] for _, mids in sorted(found.items())] + [None, None]
        want += [(*key, minute, len(mids), mids[0], firsts[i + 2]) for i, (minute, mids) in enumerate(sorted(found.items()))]
    got = MD.spread_change_rate_job(spark, medium).select("exchange", "symbol", "minute", "changes", "first_mid", "future_mid")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_top_of_book_is_replayed_without_side_totals(spark, small):
    from tickforge.plans.signals import book_bbo
    plan = book_bbo(read_table(spark, small, "book_deltas"))._jdf.queryExecution().analyzed().toString()
    assert "best_bid" in plan and "bid_total" not in plan


def test_epochs_are_tagged_without_sorting_the_feed(spark):
    far = BK.SEQ_BUCKET
    d = deltas(spark, [(1, 0, False, "bid", 99.0, 1.0), (5, 0, True, "bid", 100.0, 1.0), (9, 0, True, "bid", 100.0, 1.0),
                       (far, 0, False, "bid", 98.0, 1.0), (far + 7, 0, True, "ask", 101.0, 1.0), (far + 8, 0, False, "ask", 102.0, 1.0)])
    tagged = BK.with_epochs(d)
    assert {r.seq: r.epoch for r in tagged.collect()} == {1: -1, 5: 5, 9: 5, far: 5, far + 7: far + 7, far + 8: far + 7}
    assert "Window" not in tagged._jdf.queryExecution().executedPlan().toString()
    trades = spark.createDataFrame([("ftx", "BTC-PERP", far + 1)], "exchange string, symbol string, seq bigint")
    labels = {r.seq: (r.update, r.has_trade) for r in BK.classify_book_updates(d, trades).collect()}
    assert labels == {1: ("spread", False), 5: ("bbo", False), 9: ("depth", False), far: ("depth", False),
                      far + 7: ("bbo", True), far + 8: ("depth", False)}


def test_replay_can_return_trades_only(spark):
    d = deltas(spark, [(1, 0, True, "bid", 100.0, 1.0), (1, 1, True, "ask", 101.0, 1.0), (3, 0, False, "bid", 100.5, 1.0)])
    trades = d.where("entry = 0").select("exchange", "symbol", (F.col("seq") + 1).alias("seq"), "time")
    got = BK.replay_book(d, trades=trades.unionByName(trades), want="trade", totals=False)
    assert sorted((r.kind, r.seq, r.best_bid, r.best_ask) for r in got.collect()) == [("trade", 2, 100.0, 101.0), ("trade", 4, 100.5, 101.0)]


def test_archive_replay_leaves_side_totals_out(spark, small):
    from tickforge.plans import market_data as MD
    plan = MD.archive_raw_books_job(spark, small)._jdf.queryExecution().analyzed().toString()
    assert "bid_prices" in plan and "bid_total" not in plan
