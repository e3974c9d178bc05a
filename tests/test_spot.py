"""Spot venue messages against a plain walk over the parsed JSON, and by hand for each kind."""
import datetime as dt
import json
from decimal import Decimal

from tickforge.sources.spot import FIELDS, parse_spot_messages_job, read_spot_tables, spot_rows, write_spot_tables
from tickforge.sources.tables import SCHEMAS, read_table

AT = dt.datetime(2025, 2, 5, 12)


def walk(message_id, received, raw):
    """Rows of one message, as dictionaries."""
    try:
        m = json.loads(raw, parse_float=Decimal)
    except ValueError:
        return
    if not isinstance(m, dict) or m.get("error") is not None:
        return
    number = lambda x: None if x is None else float(x)
    time = lambda x: dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(round(Decimal(x) * 10**6)))
    params, result = m.get("params"), m.get("result")
    if m.get("method") == "trades.update":
        for i, t in enumerate(reversed(params[1])):
            yield dict(kind="trade", item=i, name=params[0], id=t["id"], time=time(t["time"]), side=t["type"], price=number(t["price"]), size=number(t["amount"]))
    elif m.get("method") == "order.update":
        event, o = params
        both = dict(name=o["market"], item=0, id=o["id"], time=time(o["mtime"]), side="sell" if o["type"] == 1 else "buy", price=number(o.get("price")))
        yield dict(both, kind="order", size=number(o["amount"]), left_size=number(o["left"]))
        if event != 1 and float(o["filledAmount"]) > 0:
            yield dict(both, kind="fill", size=number(o["filledAmount"]), fee=number(o["dealFee"]))
    elif m.get("method") == "balance.update" or m.get("id") == 4 and isinstance(result, dict):
        coins = [c for p in (params or [result]) for c in p.items()]
        for i, (coin, b) in enumerate(sorted(coins, key=lambda c: c[0])):
            yield dict(kind="balance", item=i, name=coin, time=received, available=number(b["available"]), freeze=number(b["freeze"]))
    elif m.get("id") in (6, 7) and isinstance(result, dict):
        yield dict(kind="ticker", item=0, time=received, period=result["period"], base_volume=number(result["baseVolume"]),
                   quote_volume=number(result["quoteVolume"]), **{k: number(result[k]) for k in ("open", "high", "low", "close")})


def expected(messages):
    once = {r["message_id"]: r for r in messages if r["exchange"] == "gate-io"}
    return sorted(((i, *[row.get(f) for f in FIELDS]) for i, r in once.items() for row in walk(i, r["recv_time"], r["raw"])), key=str)


def found(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_captured_messages(spark, medium):
    got = found(parse_spot_messages_job(spark, medium))
    assert got == expected(read_table(spark, medium, "venue_messages").collect())
    assert {r[1] for r in got} == {"trade", "balance", "order", "fill", "ticker"}


def test_each_kind_by_hand(spark, scratch):
    # Messages made up for the test; some are deliberately broken.
    order = '{"id":9,"market":"A_USDT","type":%s,"mtime":1738756800.1234567,"price":"2.5","amount":"4","left":"1","filledAmount":%s,"dealFee":"0.1"}'
    raws = [
        '{"method":"trades.update","params":["A_USDT",[{"id":2,"time":1738756800.5,"price":"1.5","amount":"x","type":"buy"},{"id":1,"time":1738756800,"price":1,"amount":"3","type":"sell"}]],"id":null}',
        '{"method":"balance.update","params":[{"ZED":{"available":"1","freeze":"2"}},{"ACE":{"available":"3"}}]}',
        '{"method":"order.update","params":[1,%s]}' % (order % (1, '"3"')),
        '{"method":"order.update","params":[3,%s]}' % (order % (2, '"3"')),
        '{"method":"order.update","params":[3,%s]}' % (order % (2, '"0.0"')),
        '{"error":{"code":1},"result":{"ACE":{"available":"3","freeze":"0"}},"id":4}', '{"error":null,"result":"pong","id":4}',
        '{"error":null,"id":7,"result":{"period":14400,"open":"1","close":"2","high":"3","low":"0.5","quoteVolume":"9","baseVolume":"8"}}',
        '{"error":null,"result":"pong","id":6}', '[1, 2]', '"text"', '7', 'null', '', '{"method":"trades.update","params":["A', '{"id":7,"result":{"period":1}} junk', "{}"]
    rows = [(i, AT, "gate-io", "c", raw) for i, raw in enumerate(raws)]
    rows += [rows[0], (99, AT, "ftx", "c", raws[0])]
    messages = spark.createDataFrame(rows, SCHEMAS["venue_messages"])
    at = lambda us: dt.datetime(2025, 2, 5, 12) + dt.timedelta(microseconds=us)
    want = [
        (0, dict(kind="trade", item=0, name="A_USDT", id=1, time=at(0), side="sell", price=1.0, size=3.0)),
        (0, dict(kind="trade", item=1, name="A_USDT", id=2, time=at(500000), side="buy", price=1.5)),
        (1, dict(kind="balance", item=0, name="ACE", time=AT, available=3.0)),
        (1, dict(kind="balance", item=1, name="ZED", time=AT, available=1.0, freeze=2.0)),
        (2, dict(kind="order", item=0, name="A_USDT", id=9, time=at(123457), side="sell", price=2.5, size=4.0, left_size=1.0)),
        (3, dict(kind="order", item=0, name="A_USDT", id=9, time=at(123457), side="buy", price=2.5, size=4.0, left_size=1.0)),
        (3, dict(kind="fill", item=0, name="A_USDT", id=9, time=at(123457), side="buy", price=2.5, size=3.0, fee=0.1)),
        (4, dict(kind="order", item=0, name="A_USDT", id=9, time=at(123457), side="buy", price=2.5, size=4.0, left_size=1.0)),
        (7, dict(kind="ticker", item=0, time=AT, period=14400, open=1.0, close=2.0, high=3.0, low=0.5, quote_volume=9.0, base_volume=8.0))]
    want = sorted(((i, *[row.get(f) for f in FIELDS]) for i, row in want), key=str)
    rows = spot_rows(messages)
    assert found(rows) == want
    write_spot_tables(rows, f"{scratch}/spot")
    write_spot_tables(rows.where("kind = 'trade'").limit(1), f"{scratch}/spot")  # leaves the other tables alone
    stored = found(read_spot_tables(spark, f"{scratch}/spot"))
    assert len(stored) == len(want) - 1 and [r for r in stored if r[1] != "trade"] == [r for r in want if r[1] != "trade"]
