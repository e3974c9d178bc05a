"""Bar strategies as table transforms: indicators to signals to positions to P&L.

Positions are one unit and change at the next bar's open.  Every function is
keyed by ``keys`` (the feed, plus a parameter-set id in a sweep), so one job
evaluates many feeds and parameter sets at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.operators import bars as B
from tickforge.operators import indicators as I
from tickforge.sources.tables import read_table

COMMISSION = 0.00075
START_CASH = 10000.0


def _w(keys, order="time"):
    return Window.partitionBy(*keys).orderBy(order)


def positions_from_signal(df: DataFrame, keys: Sequence[str] = ("feed",), event: Column | None = None) -> DataFrame:
    """Target = latest non-zero signal (0 before any); position = previous bar's target."""
    keys = list(keys)
    w = _w(keys)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = event if event is not None else F.when(F.col("signal") != 0, F.col("signal"))
    x = df.withColumn("target", F.coalesce(F.last(ev, ignorenulls=True).over(upto), F.lit(0)).cast("int"))
    return x.withColumn("position", F.coalesce(F.lag("target").over(w), F.lit(0)).cast("int"))


def cross_signal(x: Column, y: Column, prev_x: Column, prev_y: Column) -> Column:
    """+1 when x moves above y (from at or below), -1 when below (from at or above)."""
    return (F.when((x > y) & (prev_x <= prev_y), 1).when((x < y) & (prev_x >= prev_y), -1).otherwise(0)).cast("int")


def psar_positions(bars: DataFrame, keys: Sequence[str] = ("feed",), step: float = 0.02, limit: float = 0.2,
                   sar: DataFrame | None = None) -> DataFrame:
    """Long when the close crosses above the SAR, short when below."""
    keys = list(keys)
    s = sar if sar is not None else I.run_indicator(bars, lambda k: I.ParabolicSar(step, limit),
                                                   I.ParabolicSar.outputs, keys)
    x = bars.select(*keys, "time", "open", "close").join(s.select(*keys, "time", "sar"), [*keys, "time"])
    w = _w(keys)
    sig = cross_signal(F.col("close"), F.col("sar"), F.lag("close").over(w), F.lag("sar").over(w))
    return positions_from_signal(x.withColumn("signal", F.coalesce(sig, F.lit(0))), keys)


def supertrend_positions(bars: DataFrame, keys: Sequence[str] = ("feed",), period: int = 1,
                         multiplier: float = 1.0) -> DataFrame:
    """Long when the supertrend line crosses below the close, short when above."""
    keys = list(keys)
    s = I.run_indicator(bars, lambda k: I.Supertrend(period, multiplier), I.Supertrend.outputs, keys)
    x = bars.select(*keys, "time", "open", "close").join(s.select(*keys, "time", "supertrend"), [*keys, "time"])
    w = _w(keys)
    st, c = F.col("supertrend"), F.col("close")
    pst, pc = F.lag("supertrend").over(w), F.lag("close").over(w)
    sig = F.when((st < c) & (pst >= pc), 1).when((st > c) & (pst <= pc), -1).otherwise(0)
    return positions_from_signal(x.withColumn("signal", F.coalesce(sig, F.lit(0)).cast("int")), keys)


def mesa_positions(bars: DataFrame, keys: Sequence[str] = ("feed",), fast: float = 0.5, slow: float = 0.05) -> DataFrame:
    """Long when MAMA crosses above FAMA, short when below."""
    keys = list(keys)
    m = I.run_indicator(bars, lambda k: I.Mama(fast, slow), I.Mama.outputs, keys)
    x = bars.select(*keys, "time", "open", "close").join(m, [*keys, "time"])
    w = _w(keys)
    sig = cross_signal(F.col("mama"), F.col("fama"), F.lag("mama").over(w), F.lag("fama").over(w))
    return positions_from_signal(x.withColumn("signal", F.coalesce(sig, F.lit(0))), keys)


def candle_positions(bars: DataFrame, mode: str = "both", keys: Sequence[str] = ("feed",)) -> DataFrame:
    """Up bar after a non-up bar buys, non-up after up sells; 'long'/'short' turn one side into exits."""
    keys = list(keys)
    w = _w(keys)
    up = F.col("close") > F.col("open")
    prev_up = F.lag(up).over(w)
    sig = F.when(prev_up & ~up, -1).when(~prev_up & up, 1).otherwise(0).cast("int")
    x = bars.select(*keys, "time", "open", "close").withColumn("signal", F.coalesce(sig, F.lit(0)))
    s = F.col("signal")
    if mode == "long":
        event = F.when(s == 1, 1).when(s == -1, 0)
    elif mode == "short":
        event = F.when(s == -1, -1).when(s == 1, 0)
    else:
        event = F.when(s != 0, s)
    return positions_from_signal(x, keys, event)


def psar_ema_positions(fast: DataFrame, slow: DataFrame, ema_period: int = 21) -> DataFrame:
    """Two timeframes: enter when flat on the hourly close crossing its SAR one hourly bar ago;
    leave a long when the 15-minute EMA crossed above the close one bar ago (a short when below).

    The entry signal comes from completed hourly bars joined as of each fast
    bar; the exit state machine is a keyed scan over the fast bars.
    """
    slow_sar = I.run_indicator(slow, lambda k: I.ParabolicSar(), I.ParabolicSar.outputs)
    ws = _w(["feed"])
    slow_sig = (slow.select("feed", "time", "close").join(slow_sar, ["feed", "time"])
                .withColumn("slow_cross", F.coalesce(cross_signal(F.col("close"), F.col("sar"),
                                                                  F.lag("close").over(ws), F.lag("sar").over(ws)),
                                                     F.lit(0)))
                .withColumn("entry", F.lag("slow_cross").over(ws)))
    aligned = B.align_timeframes(fast, slow)
    f = aligned.join(slow_sig.select("feed", F.col("time").alias("slow_time"), "entry"), ["feed", "slow_time"], "left")
    e = I.run_indicator(fast, lambda k: I.Ema(ema_period), I.Ema.outputs)
    wf = _w(["feed"])
    f = (f.join(e, ["feed", "time"]).join(fast.select("feed", "time", "open"), ["feed", "time"])
         .withColumn("ema_cross", F.coalesce(cross_signal(F.col("ema"), F.col("close"),
                                                          F.lag("ema").over(wf), F.lag("close").over(wf)), F.lit(0)))
         .withColumn("exit", F.lag("ema_cross").over(wf)))
    return _run_entry_exit(f.select("feed", "time", "open", "close", F.coalesce("entry", F.lit(0)).alias("entry"),
                                    F.coalesce("exit", F.lit(0)).alias("exit")))


def _run_entry_exit(df: DataFrame) -> DataFrame:
    import pandas as pd

    from tickforge.operators.scan import ScanState, keyed_scan

    class _State(ScanState):
        def __init__(self, key):
            super().__init__(key)
            self.target = 0

        def feed(self, chunk):
            targets, positions = [], []
            for en, ex in zip(chunk["entry"].to_numpy(), chunk["exit"].to_numpy()):
                positions.append(self.target)
                if self.target == 0 and en != 0:
                    self.target = int(en)
                elif self.target == 1 and ex == 1:
                    self.target = 0
                elif self.target == -1 and ex == -1:
                    self.target = 0
                targets.append(self.target)
            out = pd.DataFrame({"feed": self.key[0], "time": chunk["time"].to_numpy(),
                                "open": chunk["open"].to_numpy(), "close": chunk["close"].to_numpy(),
                                "signal": chunk["entry"].to_numpy().astype("int32"),
                                "target": pd.Series(targets, dtype="int32"),
                                "position": pd.Series(positions, dtype="int32")})
            return out

    schema = "feed string, time timestamp, open double, close double, signal int, target int, position int"
    return keyed_scan(df, ["feed"], ["time"], _State, schema)


def size_orders(positions: DataFrame, unit: float = 1.0, keys: Sequence[str] = ("feed",)) -> DataFrame:
    """An order wherever the target changes: side by direction, quantity by the step times ``unit``."""
    keys = list(keys)
    prev = F.coalesce(F.lag("target").over(_w(keys)), F.lit(0))
    x = positions.withColumn("_prev", prev).where(F.col("target") != F.col("_prev"))
    return x.select(*keys, "time", F.when(F.col("target") > F.col("_prev"), "buy").otherwise("sell").alias("side"),
                    (F.abs(F.col("target") - F.col("_prev")) * unit).cast("double").alias("qty"), "target")


def trade_log(positions: DataFrame, commission: float = COMMISSION, keys: Sequence[str] = ("feed",)) -> DataFrame:
    """One row per closed round trip (a run of bars holding the same non-zero position)."""
    keys = list(keys)
    w = _w(keys)
    changed = F.coalesce(F.col("position") != F.lag("position").over(w), F.lit(True))
    x = positions.withColumn("_run", F.sum(changed.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = x.groupBy(*keys, "_run").agg(F.min("time").alias("open_time"), F.min_by("open", "time").alias("entry_price"),
                                         F.first("position").alias("position"))
    wr = _w(keys, "_run")
    runs = runs.withColumn("close_time", F.lead("open_time").over(wr)).withColumn(
        "exit_price", F.lead("entry_price").over(wr))
    closed = runs.where((F.col("position") != 0) & F.col("close_time").isNotNull())
    gross = (F.col("exit_price") - F.col("entry_price")) * F.col("position")
    comm = commission * (F.col("entry_price") + F.col("exit_price"))
    t = closed.select(*keys, F.when(F.col("position") > 0, "long").otherwise("short").alias("direction"),
                      "open_time", "close_time", "entry_price", "exit_price", comm.alias("commission"),
                      gross.alias("gross"), (gross - comm).alias("net"))
    wt = _w(keys, "close_time")
    return t.select(*keys, F.row_number().over(wt).cast("int").alias("trade_no"), "direction", "open_time",
                    "close_time", "entry_price", "exit_price", "commission", "gross", "net",
                    F.sum("net").over(wt.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_net"))


def equity_curve(positions: DataFrame, cash: float = START_CASH, commission: float = COMMISSION,
                 keys: Sequence[str] = ("feed",)) -> DataFrame:
    """Per bar: cash after trading at the open, marked value at the close, drawdown from the running peak."""
    keys = list(keys)
    w = _w(keys)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    d = F.col("position") - F.coalesce(F.lag("position").over(w), F.lit(0))
    x = positions.withColumn("_d", d).withColumn(
        "_flow", -(F.col("_d") * F.col("open")) - commission * F.abs(F.col("_d")) * F.col("open"))
    x = x.withColumn("cash", F.lit(cash) + F.sum("_flow").over(upto))
    x = x.withColumn("value", F.col("cash") + F.col("position") * F.col("close"))
    x = x.withColumn("_peak", F.max("value").over(upto))
    x = x.withColumn("drawdown", (F.col("_peak") - F.col("value")) / F.col("_peak") * 100)
    x = x.withColumn("max_drawdown", F.max("drawdown").over(upto))
    x = x.withColumn("_comm", commission * F.abs(F.col("_d")) * F.col("open"))
    return x.select(*keys, "time", "position", "cash", "value", "drawdown", "max_drawdown", "_d", "_comm")


def strategy_summary(equity: DataFrame, trades: DataFrame, cash: float = START_CASH,
                     keys: Sequence[str] = ("feed",)) -> DataFrame:
    """Final cash and value, commissions, gross and net profit, return and order count; best first."""
    keys = list(keys)
    last = equity.groupBy(*keys).agg(
        F.max_by(F.struct("cash", "value"), "time").alias("f"),
        F.sum("_comm").alias("commission"),
        F.count_if(F.col("_d") != 0).alias("number_trades"))
    pnl = trades.groupBy(*keys).agg(F.sum("gross").alias("gross"), F.sum("net").alias("net"))
    j = last.join(pnl, keys, "left")
    ret = F.bround((F.col("f.value") / cash - 1) * 100, 6)
    out = j.select(*keys, F.col("f.cash").alias("final_cash"), F.col("f.value").alias("final_value"),
                   "commission", F.coalesce("gross", F.lit(0.0)).alias("gross"),
                   F.coalesce("net", F.lit(0.0)).alias("net"), ret.alias("pct_return"), "number_trades")
    # A global rank over one row per strategy run (feeds times parameter sets).
    w = Window.orderBy(F.col("pct_return").desc(), *keys)
    return out.select(F.row_number().over(w).cast("int").alias("rank"), *out.columns)


# Jobs over a table folder.

def _bars(spark: SparkSession, root: str) -> DataFrame:
    return B.clean_bars(read_table(spark, root, "minute_bars"))


def fill_bar_gaps_job(spark, root):
    """Every minute of every feed, gaps copied from the previous bar."""
    return B.fill_bar_gaps(_bars(spark, root))


def resample_bars_job(spark, root, width: int = 15, last_n: int | None = None):
    """Gap-filled minutes resampled to wider bars."""
    return B.resample_bars(B.fill_bar_gaps(_bars(spark, root)), width, last_n)


def pct_change_job(spark, root):
    """Bar-to-bar close change per feed."""
    return B.pct_change(_bars(spark, root))


def rollup_candles_job(spark, root, n: int = 3):
    """Candles rolled up by count."""
    return B.rollup_candles(_bars(spark, root), n)


def anchored_trade_bars_job(spark, root, period: int = 60):
    """Trade bars anchored at their first trade."""
    from tickforge.plans.features import unique_trades
    return B.anchored_trade_bars(unique_trades(read_table(spark, root, "trades")), period)


def period_ticker_job(spark, root):
    """Four-hour and daily tickers from trades."""
    from tickforge.plans.features import unique_trades
    return B.period_ticker(unique_trades(read_table(spark, root, "trades")))


def align_timeframes_job(spark, root):
    """15-minute bars with the latest completed hourly bar."""
    filled = B.fill_bar_gaps(_bars(spark, root))
    return B.align_timeframes(B.resample_bars(filled, 15), B.resample_bars(filled, 60))


def heikin_ashi_job(spark, root, passes: int = 3):
    """Heikin-Ashi candles, three passes."""
    return I.heikin_ashi(_bars(spark, root), passes)


def ema_job(spark, root, period: int = 21):
    """EMA of the close."""
    return I.ema(_bars(spark, root), period)


def atr_job(spark, root, period: int = 7):
    """True range and ATR."""
    return I.atr(_bars(spark, root), period)


def parabolic_sar_job(spark, root):
    """Parabolic SAR."""
    return I.parabolic_sar(_bars(spark, root))


def mama_fama_job(spark, root):
    """MESA adaptive moving averages."""
    return I.mama_fama(_bars(spark, root))


def supertrend_job(spark, root):
    """Supertrend line and bands."""
    return I.supertrend(_bars(spark, root))


def crossover_job(spark, root, period: int = 21):
    """Close against its EMA: crossing signals."""
    b = _bars(spark, root)
    x = b.select("feed", "time", "close").join(I.ema(b, period), ["feed", "time"])
    return I.crossover(x, "close", "ema").select("feed", "time", "cross")


def psar_positions_job(spark, root):
    """SAR strategy signals and positions."""
    return psar_positions(_bars(spark, root)).select("feed", "time", "signal", "position")


def supertrend_positions_job(spark, root):
    """Supertrend strategy signals and positions."""
    return supertrend_positions(_bars(spark, root)).select("feed", "time", "signal", "position")


def candle_positions_job(spark, root, mode: str = "both"):
    """Candle-colour strategy signals and positions."""
    return candle_positions(_bars(spark, root), mode).select("feed", "time", "signal", "position")


def mesa_positions_job(spark, root):
    """MESA strategy signals and positions."""
    return mesa_positions(_bars(spark, root)).select("feed", "time", "signal", "position")


def psar_ema_positions_job(spark, root):
    """Two-timeframe SAR entry and EMA exit positions."""
    filled = B.fill_bar_gaps(_bars(spark, root))
    return psar_ema_positions(B.resample_bars(filled, 15), B.resample_bars(filled, 60)) \
        .select("feed", "time", "signal", "target", "position")


def size_orders_job(spark, root, unit: float = 1.0):
    """Orders moving each feed to its SAR target."""
    return size_orders(psar_positions(_bars(spark, root)), unit)


def trade_log_job(spark, root):
    """Round trips of the SAR strategy."""
    return trade_log(psar_positions(_bars(spark, root)))


def equity_curve_job(spark, root):
    """Per-bar equity of the SAR strategy."""
    return equity_curve(psar_positions(_bars(spark, root))).drop("_d", "_comm")


def strategy_summary_job(spark, root):
    """Final figures of the SAR strategy per feed."""
    pos = psar_positions(_bars(spark, root))
    return strategy_summary(equity_curve(pos), trade_log(pos))


def strategy_backtest_sweep(bars: DataFrame, ema_periods=(19, 20, 21), sar_steps=(0.02,),
                            supertrend_params=((1, 1.0), (7, 3.0)), candle_modes=("both", "long", "short")) -> DataFrame:
    """Every strategy over every feed and parameter set, ranked by return.

    Each parameter set gets a run id that joins the feed in the key, so one
    scan per indicator family covers the whole grid in parallel.
    """
    spark = bars.sparkSession
    runs = []
    for step in sar_steps:
        runs.append(("psar", f"step={step}", lambda b, k, s=step: psar_positions(b, k, step=s)))
    for period, mult in supertrend_params:
        runs.append(("supertrend", f"period={period},multiplier={mult}",
                     lambda b, k, p=period, m=mult: supertrend_positions(b, k, p, m)))
    for mode in candle_modes:
        runs.append(("candle", f"mode={mode}", lambda b, k, m=mode: candle_positions(b, m, k)))
    runs.append(("mesa", "fast=0.5,slow=0.05", lambda b, k: mesa_positions(b, k)))
    for period in ema_periods:
        def ema_cross(b, k, p=period):
            e = I.run_indicator(b, lambda key: I.Ema(p), I.Ema.outputs, k)
            x = b.select(*k, "time", "open", "close").join(e, [*k, "time"])
            c = I.crossover(x, "close", "ema", keys=k)
            return positions_from_signal(c.withColumn("signal", F.col("cross")), k)
        runs.append(("ema_cross", f"period={period}", ema_cross))
    parts = []
    keys = ["feed", "run"]
    for i, (name, params, fn) in enumerate(runs):
        b = bars.withColumn("run", F.lit(i))
        pos = fn(b, keys).select(*keys, "time", "open", "close", "position")
        summ = strategy_summary(equity_curve(pos, keys=keys), trade_log(pos, keys=keys), keys=keys).drop("rank")
        parts.append(summ.withColumn("strategy", F.lit(name)).withColumn("params", F.lit(params)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.orderBy(F.col("pct_return").desc(), "feed", "strategy", "params")
    del spark
    return out.select(F.row_number().over(w).cast("int").alias("rank"), "feed", "strategy", "params",
                      "final_cash", "final_value", "commission", "gross", "net", "pct_return", "number_trades")


def strategy_backtest_sweep_job(spark, root):
    """All strategies and parameter sets over all feeds, ranked by return."""
    return strategy_backtest_sweep(_bars(spark, root))


_BARS_SQL = """bars AS (
  SELECT DISTINCT ON (feed, time) feed, make_timestamp(time * 1000) AS time, open, high, low, close,
    coalesce(volume, 0) AS volume
  FROM minute_bars ORDER BY feed, time
)"""

# Reference SQL (DuckDB) over minute_bars: bar-to-bar change of the close.
PCT_CHANGE_SQL = f"""
WITH {_BARS_SQL}
SELECT feed, time, close,
  CASE WHEN lag(close) OVER w = 0 THEN NULL ELSE close / lag(close) OVER w - 1 END AS pct
FROM bars WINDOW w AS (PARTITION BY feed ORDER BY time)
"""

# Reference SQL (DuckDB) over minute_bars: candles rolled up three at a time.
ROLLUP_CANDLES_SQL = f"""
WITH {_BARS_SQL}, g AS (
  SELECT *, (row_number() OVER (PARTITION BY feed ORDER BY time) - 1) // 3 AS grp FROM bars
)
SELECT feed, max(time) AS time, arg_min(open, time) AS open, max(high) AS high, min(low) AS low,
  arg_max(close, time) AS close, sum(volume) AS volume,
  CASE WHEN sum(volume) <> 0 THEN sum(close * volume) / sum(volume) END AS vwap
FROM g GROUP BY feed, grp HAVING count(*) = 3
"""

# Reference SQL (DuckDB) over minute_bars: every minute, gaps copied from the bar before.
FILL_BAR_GAPS_SQL = f"""
WITH {_BARS_SQL}, span AS (
  SELECT feed, min(time) AS t0, max(time) AS t1 FROM bars GROUP BY feed
), grid AS (
  SELECT feed, unnest(generate_series(t0, t1, INTERVAL 1 MINUTE)) AS time FROM span
)
SELECT g.feed, g.time, b.open, b.high, b.low, b.close, b.volume, b.time <> g.time AS is_filled
FROM grid g ASOF JOIN bars b ON g.feed = b.feed AND g.time >= b.time
"""
