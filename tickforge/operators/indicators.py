"""Recursive bar indicators, each a small per-feed state machine run by the keyed scan.

Published definitions: Wilder (1978) for ATR and the parabolic SAR, Ehlers
(2001) for MAMA/FAMA, and the usual Heikin-Ashi and supertrend recurrences.
Warm-up rows return NULL.  The scan keys on ``feed`` plus any extra key
columns (for example a parameter-set id in a sweep), so many feeds and
parameter sets run in parallel while each series stays sequential.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.operators.scan import ScanState, keyed_scan


class Ema:
    """EMA of the close: NULL for ``period - 1`` bars, seeded with the simple mean."""
    outputs = ["ema"]

    def __init__(self, period: int = 21):
        self.period, self.n, self.total, self.prev = period, 0, 0.0, None

    def update(self, o, h, l, c):
        self.n += 1
        if self.n < self.period:
            self.total += c
            return (None,)
        if self.n == self.period:
            self.prev = (self.total + c) / self.period
        else:
            self.prev = self.prev + (c - self.prev) * 2.0 / (self.period + 1)
        return (self.prev,)


class Atr:
    """True range and Wilder-smoothed ATR seeded with the mean of the first ``period`` ranges."""
    outputs = ["tr", "atr"]

    def __init__(self, period: int = 7):
        self.period, self.n, self.total, self.prev, self.prev_close = period, 0, 0.0, None, None

    def update(self, o, h, l, c):
        if self.prev_close is None:
            tr = h - l
        else:
            tr = max(h - l, abs(h - self.prev_close), abs(l - self.prev_close))
        self.prev_close = c
        self.n += 1
        if self.n < self.period:
            self.total += tr
            return tr, None
        if self.n == self.period:
            self.prev = (self.total + tr) / self.period
        else:
            self.prev = self.prev + (tr - self.prev) / self.period
        return tr, self.prev


class ParabolicSar:
    """Wilder's stop-and-reverse; starts on bar 2 in the direction of the first close change."""
    outputs = ["sar", "is_long"]

    def __init__(self, step: float = 0.02, limit: float = 0.2):
        self.step, self.limit = step, limit
        self.bars = []
        self.sar = self.ep = self.af = self.long = None

    def update(self, o, h, l, c):
        bars = self.bars
        bars.append((h, l, c))
        if len(bars) > 3:
            bars.pop(0)
        if self.sar is None:
            if len(bars) < 2:
                return None, None
            (h1, l1, c1), (h2, l2, c2) = bars[-2], bars[-1]
            self.long = c2 > c1
            self.sar = l1 if self.long else h1
            self.ep = h2 if self.long else l2
            self.af = self.step
            return self.sar, self.long
        (hp, lp, _), (hpp, lpp, _) = bars[-2], bars[-3] if len(bars) >= 3 else bars[-2]
        sar = self.sar + self.af * (self.ep - self.sar)
        if self.long:
            sar = min(sar, lp, lpp)
            if l <= sar:
                self.long, sar, self.ep, self.af = False, self.ep, l, self.step
            elif h > self.ep:
                self.ep, self.af = h, min(self.af + self.step, self.limit)
        else:
            sar = max(sar, hp, hpp)
            if h >= sar:
                self.long, sar, self.ep, self.af = True, self.ep, h, self.step
            elif l < self.ep:
                self.ep, self.af = l, min(self.af + self.step, self.limit)
        self.sar = sar
        return sar, self.long


class Supertrend:
    """ATR bands around the median price that only tighten; the line flips when the close crosses."""
    outputs = ["final_upper", "final_lower", "supertrend"]

    def __init__(self, period: int = 1, multiplier: float = 1.0):
        self.atr = Atr(period)
        self.mult = multiplier
        self.fu = self.fl = self.prev_close = None
        self.on_upper = True

    def update(self, o, h, l, c):
        _, atr = self.atr.update(o, h, l, c)
        prev_close = self.prev_close
        self.prev_close = c
        if atr is None:
            return None, None, None
        mid = (h + l) / 2
        bu, bl = mid + self.mult * atr, mid - self.mult * atr
        if self.fu is None:
            self.fu, self.fl = bu, bl
        else:
            self.fu = bu if (bu < self.fu or prev_close > self.fu) else self.fu
            self.fl = bl if (bl > self.fl or prev_close < self.fl) else self.fl
            if self.on_upper and c > self.fu:
                self.on_upper = False
            elif not self.on_upper and c < self.fl:
                self.on_upper = True
        return self.fu, self.fl, (self.fu if self.on_upper else self.fl)


class HeikinAshi:
    """``passes`` stacked Heikin-Ashi smoothings; each pass reads the previous pass's candles."""
    outputs = ["ha_open", "ha_high", "ha_low", "ha_close"]

    def __init__(self, passes: int = 3):
        self.prev = [None] * passes

    def update(self, o, h, l, c):
        for p, prev in enumerate(self.prev):
            close = (o + h + l + c) / 4
            op = (o + c) / 2 if prev is None else (prev[0] + prev[1]) / 2
            self.prev[p] = (op, close)
            o, h, l, c = op, max(h, op, close), min(l, op, close), close
        return o, h, l, c


class Mama:
    """Ehlers' MESA adaptive moving average (MAMA) and its following average (FAMA).

    Input is the median price (high + low) / 2.  The first six bars are
    warm-up: they seed the averages with the price and return NULL.
    """
    outputs = ["mama", "fama"]
    WARMUP = 6

    def __init__(self, fast: float = 0.5, slow: float = 0.05):
        self.fast, self.slow = fast, slow
        self.n = 0
        self.price, self.smooth, self.det, self.i1, self.q1 = [], [], [], [], []
        self.i2 = self.q2 = self.re = self.im = 0.0
        self.period = self.smooth_period = self.phase = 0.0
        self.mama = self.fama = None

    @staticmethod
    def _hilbert(x, adj):
        def at(k):
            return x[-1 - k] if len(x) > k else 0.0
        return (0.0962 * at(0) + 0.5769 * at(2) - 0.5769 * at(4) - 0.0962 * at(6)) * adj

    @staticmethod
    def _push(buf, v, keep=7):
        buf.append(v)
        if len(buf) > keep:
            buf.pop(0)

    def update(self, o, h, l, c):
        price = (h + l) / 2
        self.n += 1
        self._push(self.price, price, 4)
        p = self.price
        smooth = (4 * p[-1] + 3 * (p[-2] if len(p) > 1 else 0) + 2 * (p[-3] if len(p) > 2 else 0)
                  + (p[-4] if len(p) > 3 else 0)) / 10
        self._push(self.smooth, smooth)
        adj = 0.075 * self.period + 0.54
        self._push(self.det, self._hilbert(self.smooth, adj))
        self._push(self.q1, self._hilbert(self.det, adj))
        self._push(self.i1, self.det[-4] if len(self.det) > 3 else 0.0)
        ji, jq = self._hilbert(self.i1, adj), self._hilbert(self.q1, adj)
        i1, q1 = self.i1[-1], self.q1[-1]
        i2 = 0.2 * (i1 - jq) + 0.8 * self.i2
        q2 = 0.2 * (q1 + ji) + 0.8 * self.q2
        re = 0.2 * (i2 * self.i2 + q2 * self.q2) + 0.8 * self.re
        im = 0.2 * (i2 * self.q2 - q2 * self.i2) + 0.8 * self.im
        self.i2, self.q2, self.re, self.im = i2, q2, re, im
        prev_period = self.period
        period = prev_period
        if im != 0 and re != 0:
            period = 360.0 / math.degrees(math.atan(im / re))
        if prev_period > 0:
            period = min(max(period, 0.67 * prev_period), 1.5 * prev_period)
        period = min(max(period, 6.0), 50.0)
        self.period = 0.2 * period + 0.8 * prev_period
        self.smooth_period = 0.33 * self.period + 0.67 * self.smooth_period
        prev_phase = self.phase
        if i1 != 0:
            self.phase = math.degrees(math.atan(q1 / i1))
        delta = max(1.0, prev_phase - self.phase)
        alpha = max(self.slow, self.fast / delta)
        if self.n <= self.WARMUP or self.mama is None:
            self.mama = self.fama = price
            return None, None
        self.mama = alpha * price + (1 - alpha) * self.mama
        self.fama = 0.5 * alpha * self.mama + (1 - 0.5 * alpha) * self.fama
        return self.mama, self.fama


class _Series(ScanState):
    def __init__(self, key, make: Callable[[tuple], object], key_names: Sequence[str]):
        super().__init__(key)
        self.ind = make(key)
        self.key_names = list(key_names)

    def feed(self, chunk: pd.DataFrame):
        o = chunk["open"].to_numpy(dtype=float)
        h = chunk["high"].to_numpy(dtype=float)
        lo = chunk["low"].to_numpy(dtype=float)
        c = chunk["close"].to_numpy(dtype=float)
        rows = [self.ind.update(o[i], h[i], lo[i], c[i]) for i in range(len(chunk))]
        out = pd.DataFrame(rows, columns=self.ind.outputs)
        for name, value in zip(self.key_names, self.key):
            out[name] = value
        out["time"] = chunk["time"].to_numpy()
        for col in self.ind.outputs:
            if col == "is_long":
                out[col] = out[col].astype("boolean")
            else:
                out[col] = pd.to_numeric(out[col], errors="coerce").astype("float64")
        return out[[*self.key_names, "time", *self.ind.outputs]]


def run_indicator(bars: DataFrame, make: Callable[[tuple], object], outputs: Sequence[str],
                  keys: Sequence[str] = ("feed",)) -> DataFrame:
    """Run a per-row indicator over each key's bars in time order."""
    keys = list(keys)
    types = {"is_long": "boolean"}
    schema = ", ".join([f"{k} {bars.schema[k].dataType.simpleString()}" for k in keys] + ["time timestamp"]
                       + [f"{o} {types.get(o, 'double')}" for o in outputs])
    x = bars.select(*keys, "time", "open", "high", "low", "close")
    return keyed_scan(x, keys, ["time"], lambda k: _Series(k, make, keys), schema)


def ema(bars: DataFrame, period: int = 21) -> DataFrame:
    return run_indicator(bars, lambda k: Ema(period), Ema.outputs)


def atr(bars: DataFrame, period: int = 7) -> DataFrame:
    return run_indicator(bars, lambda k: Atr(period), Atr.outputs)


def parabolic_sar(bars: DataFrame, step: float = 0.02, limit: float = 0.2) -> DataFrame:
    return run_indicator(bars, lambda k: ParabolicSar(step, limit), ParabolicSar.outputs)


def supertrend(bars: DataFrame, period: int = 1, multiplier: float = 1.0) -> DataFrame:
    return run_indicator(bars, lambda k: Supertrend(period, multiplier), Supertrend.outputs)


def heikin_ashi(bars: DataFrame, passes: int = 3) -> DataFrame:
    return run_indicator(bars, lambda k: HeikinAshi(passes), HeikinAshi.outputs)


def mama_fama(bars: DataFrame, fast: float = 0.5, slow: float = 0.05) -> DataFrame:
    return run_indicator(bars, lambda k: Mama(fast, slow), Mama.outputs)


def crossover(df: DataFrame, a: str, b: str, keys: Sequence[str] = ("feed",), order: str = "time") -> DataFrame:
    """+1 where ``a`` crosses above ``b``, -1 below, else 0; a tie carries the last non-zero side."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = F.signum(F.col(a) - F.col(b))
    x = df.withColumn("_d", d)
    x = x.withColumn("_d", F.when(F.col("_d") == 0,
                                  F.coalesce(F.last(F.when(F.col("_d") != 0, F.col("_d")), ignorenulls=True).over(upto),
                                             F.lit(0.0)))
                     .otherwise(F.col("_d")))
    prev = F.lag("_d").over(w)
    cross = (F.when((F.col("_d") == 1) & (prev == -1), 1).when((F.col("_d") == -1) & (prev == 1), -1).otherwise(0))
    return x.withColumn("cross", cross.cast("int")).drop("_d")
