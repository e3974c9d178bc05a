import datetime as dt
import json

from tickforge.operators import l3 as L3
from tickforge.plans import accounts as A
from tickforge.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 2, 3, 12, 0)


def polls(spark, rows):
    """Rows: (poll_id, minutes after T0, subaccount, endpoint, payload object or raw text)."""
    data = [(pid, T0 + dt.timedelta(minutes=m), sub, ep, p if isinstance(p, str) else json.dumps(p))
            for pid, m, sub, ep, p in rows]
    return spark.createDataFrame(data, SCHEMAS["account_polls"])


def updates(spark, rows):
    """Rows: (update_id, seconds after T0, order_id, side, status, price, remaining)."""
    data = [(uid, T0 + dt.timedelta(seconds=s), "", oid, "BTC-PERP", side, "limit", status, None, price,
             rem, 0.0, rem, None, False) for uid, s, oid, side, status, price, rem in rows]
    return spark.createDataFrame(data, SCHEMAS["order_updates"])


def test_queue_priority_moves_on_increase_and_price_change(spark):
    u = updates(spark, [(1, 0, 10, "buy", "new", 100.0, 1.0), (2, 1, 11, "buy", "new", 100.0, 1.0),
                        (3, 2, 10, "buy", "open", 100.0, 2.0)])
    q = [(r.order_id, r.queue_pos) for r in L3.queue_positions(L3.l3_ticks(u)).orderBy("queue_pos").collect()]
    assert q == [(11, 1), (10, 2)]
    u = updates(spark, [(1, 0, 10, "buy", "new", 100.0, 2.0), (2, 1, 11, "buy", "new", 100.0, 1.0),
                        (3, 2, 10, "buy", "open", 100.0, 1.0)])
    q = [(r.order_id, r.queue_pos) for r in L3.queue_positions(L3.l3_ticks(u)).orderBy("queue_pos").collect()]
    assert q == [(10, 1), (11, 2)]


def test_closed_and_zero_remaining_orders_leave_the_book(spark):
    u = updates(spark, [(1, 0, 10, "buy", "new", 100.0, 1.0), (2, 1, 11, "sell", "new", 101.0, 1.0),
                        (3, 2, 10, "buy", "closed", 100.0, 1.0), (4, 3, 11, "sell", "open", 101.0, 0.0),
                        (5, 4, 12, "sell", "open", 102.0, 3.0)])
    rest = [(r.order_id, r.side, r.qty) for r in L3.resting_orders(L3.l3_ticks(u)).collect()]
    assert rest == [(12, "ask", 3.0)]


def test_wallet_latest_successful_poll_and_cents(spark):
    p = polls(spark, [
        (1, 0, "a", "balances", {"success": True, "result": [{"coin": "BTC", "free": 1.004, "total": 2.005,
                                                               "usdValue": 10.0}]}),
        (2, 5, "a", "balances", {"success": True, "result": [{"coin": "BTC", "free": None, "total": 0.125,
                                                               "usdValue": 5.555}, {"coin": "USD", "free": 0,
                                                                                    "total": 0, "usdValue": 0}]}),
        (3, 9, "a", "balances", '{"success": true, "result": [{"coin"'),  # truncated, made up for the test
        (4, 7, "a", "balances", {"success": False, "error": "x"}),
    ])
    got = [(r.coin, r.free, r.total, r.usd_value) for r in A.wallet_snapshot(p).collect()]
    assert got == [("BTC", 0.0, 0.12, 5.56)]


def test_account_summary_sums_integers_and_rounds_after_summing(spark):
    def acc(v, pos, today, total):
        return {"success": True, "result": {
            "totalAccountValue": v, "totalPositionSize": pos, "collateral": v, "freeCollateral": v,
            "pnl": {"today": today, "totalPnl": total}}}
    p = polls(spark, [(1, 0, "", "account", acc(100.004, 1.00004, {"X": 1, "Y": 0.5}, {"X": 2})),
                      (2, 0, "b", "account", acc(50.004, 2.00004, {"X": None}, {"X": 3.25}))])
    got = {r.subaccount: r for r in A.account_summary(p).collect()}
    assert set(got) == {"Main", "b", "Total"}
    assert got["Main"].today_pnl == 1.5 and got["b"].today_pnl == 0.0
    assert got["Total"].account_value == 150.01 and got["Total"].position_size == 3.0001
    assert got["Total"].total_pnl == 5.25


def test_market_making_alert_needs_three_rising_distinct_readings(spark):
    def day(near, at):
        return {"success": True, "result": [{"market": "M", "date": "Mon, 03 Feb 2025 00:00:00 GMT",
                                             "atBboFractionPassed": at, "nearBboFractionPassed": near}]}
    p = polls(spark, [(1, 0, "a", "mm_stats_day", day(0.1, 0.1)), (2, 10, "a", "mm_stats_day", day(0.1, 0.1)),
                      (3, 20, "a", "mm_stats_day", day(0.2, 0.2)), (4, 30, "a", "mm_stats_day", day(0.3, 0.3)),
                      (5, 40, "a", "mm_stats_day", day(0.4, 0.35))])
    got = [(r.poll_time.minute, r.deep_0, r.deep_2) for r in A.market_making_alerts(p).orderBy("poll_time").collect()]
    assert got == [(30, 0.1, 0.3), (40, 0.2, 0.4)]


def test_hedge_reasons_guard_and_signing(spark):
    markets = spark.createDataFrame([("BTC-PERP ", "ftx", "BTC", "MarketType.perpetual", True, 1.0, 0.0001,
                                      None, None, None, None, None)], SCHEMAS["markets"])
    p = polls(spark, [(1, 0, "h", "positions", {"success": True, "result": [
        {"future": "BTC-PERP", "side": "buy", "entryPrice": 50000.0, "netSize": 0.2}]})])
    t = T0 + dt.timedelta(minutes=5)
    req = spark.createDataFrame([
        ("1-0", t, "BTC-PERP", "0.123456789123", "sell", "g"),
        ("2-0", t, "BTC-PERP", "0.5", "buy", "h"),
        ("3-0", t, "BTC-PERP", "abc", "buy", "g"),
        ("4-0", t, "BTC-PERP", "1", "BUY", "g"),
        ("5-0", t, "btc-perp", "1", "buy", "g"),
        ("6-0", t, "BTC-PERP", "0", "buy", "g"),
        ("7-0", t, None, "1", "buy", "g"),
        ("1-0", t, "BTC-PERP", "0.123456789123", "sell", "g"),
    ], SCHEMAS["hedge_requests"])
    got = {r.stream_id: (r.status, r.reason, r.signed_size) for r in A.hedge_orders(req, markets, p).collect()}
    assert len(got) == 7
    assert got["1-0"][0] == "intent" and str(got["1-0"][2]) == "-0.12345679"
    assert got["2-0"][1] == "notional_limit"
    assert [got[k][1] for k in ("3-0", "4-0", "5-0", "6-0", "7-0")] == [
        "bad_size", "bad_side", "unknown_market", "zero_size", "missing_field"]


def test_idle_market_alerts_against_a_check_by_check_walk(spark, medium):
    import pandas as pd

    from tickforge.sources.tables import read_table
    u = read_table(spark, medium, "order_updates")
    got = {(r.check_time, r.market): (r.last_close_time, r.seconds_late) for r in A.idle_market_alerts(u).collect()}
    p = u.toPandas()
    markets = sorted(p.market.unique())
    live = p[~p.is_snapshot].drop_duplicates("update_id").sort_values(["time", "update_id"])
    live["day"] = live.time.dt.normalize()
    start = pd.Timestamp("2025-02-03")
    exp = {}
    g = start
    while g <= p.time.max():
        day = live[(live.day == g.normalize()) & (live.time <= g)]
        last = day.groupby("order_id").tail(1)
        open_markets = set(last[last.status.isin(["new", "open"])].market)
        closes = day[day.status == "closed"].groupby("market").time.max()
        for m in markets:
            if m in open_markets:
                continue
            lc = closes.get(m)
            late = None if lc is None else (g - lc).total_seconds()
            if late is None or late > 2400:
                exp[(g.to_pydatetime(), m)] = (None if lc is None else lc.to_pydatetime(), late)
        g += pd.Timedelta(seconds=2400)
    assert set(got) == set(exp)
    for k, (lc, late) in exp.items():
        assert got[k][0] == lc and (late is None or abs(got[k][1] - late) < 1e-6)


def test_balance_position_against_a_fill_by_fill_walk(spark):
    # Made-up spot fills over four days: side flips, a repeated fill row, a
    # fill without a price, a perpetual fill that must not count and a second coin.
    fill_rows = [  # (fill_id, hours after T0, market, side, price)
        (1, 0, "BTC/USD", "buy", 100.0), (2, 5, "BTC/USD", "buy", 110.0), (2, 5, "BTC/USD", "buy", 110.0),
        (3, 20, "BTC/USD", "buy", 130.0), (4, 30, "BTC/USD", "sell", None), (5, 31, "BTC/USD", "sell", 90.0),
        (6, 50, "BTC/USD", "sell", 80.0), (7, 50, "BTC/USD", "buy", 120.0), (8, 75, "BTC/USD", "buy", 125.0),
        (9, 6, "BTC-PERP", "sell", 1.0), (10, 10, "ETH/USD", "sell", 10.0), (11, 40, "ETH_USDT", "sell", 12.0)]
    fills = spark.createDataFrame(
        [(fid, (T0 + dt.timedelta(hours=h)).isoformat(), "a", m, 1, fid, p, 1.0, side, 0.0, 0.0, "taker")
         for fid, h, m, side, p in fill_rows], SCHEMAS["fills"])
    poll_rows = []
    for pid, hours in enumerate([-1, 5, 25, 30, 31.5, 50, 60, 80], start=1):
        result = [{"coin": "BTC", "free": 0.0, "total": 1.0 + pid % 3}, {"coin": "ETH", "free": 0.0, "total": 2.0}]
        poll_rows.append((pid, hours * 60, "a", "balances", {"success": True, "result": result}))
    poll_rows.append((99, 70 * 60, "a", "balances", {"success": False, "error": "made up"}))
    out = {(r.coin, r.poll_id): r for r in A.balance_position(polls(spark, poll_rows), fills).collect()}

    seen, walk = set(), {}
    for fid, h, m, side, p in sorted(fill_rows, key=lambda r: (r[1], r[0])):
        if fid in seen or ("/" not in m and "_" not in m):
            continue
        seen.add(fid)
        coin = m.split("/")[0].split("_")[0]
        marks = walk.setdefault(coin, [])
        run = [] if not marks or marks[-1][1] != side else marks[-1][2]
        run = run + ([p] if p is not None else [])
        marks.append((h, side, run, sum(run) / len(run) if run else None))
    assert len(out) == 16
    for pid, hours in enumerate([-1, 5, 25, 30, 31.5, 50, 60, 80], start=1):
        for coin, start, total in [("BTC", 2.0, 1.0 + pid % 3), ("ETH", 2.0, 2.0)]:
            avgs = [a for h, _, _, a in walk[coin] if h <= hours and a is not None]
            r = out[(coin, pid)]
            assert r.size == abs(total - start)
            assert r.side == ("buy" if total > start else "sell" if total < start else "flat")
            assert abs(r.avg_price - (avgs[-1] if avgs else 0.0)) < 1e-9, (coin, pid, r.avg_price, avgs)
