"""Order flow on a time grid against a plain walk, with trades that arrive late."""
import math
import random
from datetime import datetime, timedelta, timezone

from tickforge.plans.signals import orderflow_on_grid


def test_last_trades_by_seq_like_plain_walk(spark):
    rng = random.Random(8)
    t0 = datetime(2025, 2, 3, 11, 30, tzinfo=timezone.utc)
    rows, now = [], 0.0
    for seq in range(400):  # made up: some gaps over an hour, a fifth of the trades up to 50 seconds late
        now += rng.choice([0, 1.5, 7, 30, 30, 400 if seq % 50 else 5000])
        time = t0 + timedelta(seconds=max(0.0, now - (rng.random() * 50 if rng.random() < 0.2 else 0)))
        rows.append((time, "ftx", rng.choice("AB"), seq, rng.uniform(1, 9), rng.uniform(1, 9), rng.choice(["buy", "sell", None]), None, seq))
    trades = spark.createDataFrame(rows, "time timestamp, exchange string, symbol string, trade_id long, price double, size double, "
                                         "side string, liquidation boolean, seq long")
    want = {}
    for symbol in "AB":
        own = [(r[0].timestamp(), r[8], r[4] * r[5] * {"buy": 1, "sell": -1, None: 0}[r[6]]) for r in rows if r[2] == symbol]
        first, last = min(own)[0] // 60 * 60, math.ceil(max(own)[0] / 60) * 60
        for g in range(int(first), int(last) + 1, 60):
            near = sorted((x for x in own if x[0] <= g), key=lambda x: -x[1])[:5]
            want[symbol, g] = sum(v * math.exp(-math.floor(g - t) / 60) for t, _, v in near)
    got = {(r["symbol"], r["at"]): r["flow"] for r in orderflow_on_grid(trades, 60, 5).selectExpr(
        "symbol", "unix_seconds(grid_time) as at", "flow").collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9) for k in want)
