"""Research signals: order flow, spread-change rate and the mid-price model.

Order flow over "the last n trades" is an equi-join, not a per-instrument
window: each trade gets its running position (skew-safe), fans out to the n
positions it contributes to, and the contributions are summed per target.
The mid-price model is least squares from per-instrument moments, one
aggregation with no data brought to the driver.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.operators.book import INSTRUMENT, SEQ_BUCKET, classified_book, replay_book, seq_bucket
from tickforge.operators.scan import carry_forward, neighbour, running_index, time_grid
from tickforge.session import materialize

HOUR_US = 3_600_000_000


def _signed_notional(trades: DataFrame) -> DataFrame:
    sign = F.when(F.col("side") == "buy", 1.0).when(F.col("side") == "sell", -1.0).otherwise(0.0)
    return trades.withColumn("_v", sign * F.col("price") * F.col("size"))


def _decayed(ref_us, t_us):
    age = F.floor((ref_us - t_us) / 1_000_000)
    return F.exp(-age / 60.0)


def orderflow(trades: DataFrame, windows: Sequence[int] = (10,), width: int = SEQ_BUCKET) -> DataFrame:
    """Decayed signed notional over the last n trades (including this one) for each n in ``windows``.

    Returns one row per trade with ``flow_<n>``, ``pos_flow_<n>`` and ``neg_flow_<n>``.
    """
    nmax = max(windows)
    t = running_index(_signed_notional(trades), INSTRUMENT, ["seq"], seq_bucket("seq", width))
    t = t.withColumn("_us", F.unix_micros("time"))
    src = t.select(*INSTRUMENT, "idx", "_v", F.col("_us").alias("_src_us"),
                   F.explode(F.sequence(F.lit(0), F.lit(nmax - 1))).alias("_k"))
    src = src.withColumn("idx", F.col("idx") + F.col("_k"))
    ref = t.select(*INSTRUMENT, "idx", "trade_id", "time", "seq", "side", F.col("_us").alias("_ref_us"))
    j = ref.join(src, [*INSTRUMENT, "idx"])
    term = F.col("_v") * _decayed(F.col("_ref_us"), F.col("_src_us"))
    aggs = []
    for n in windows:
        inside = F.col("_k") < n
        aggs += [F.sum(F.when(inside, term)).alias(f"flow_{n}"),
                 F.sum(F.when(inside & (term > 0), term)).alias(f"pos_flow_{n}"),
                 F.sum(F.when(inside & (term < 0), -term)).alias(f"neg_flow_{n}")]
    out = j.groupBy(*INSTRUMENT, "idx", "trade_id", "time", "seq", "side").agg(*aggs)
    fills = {}
    for n in windows:
        fills[f"pos_flow_{n}"] = 0.0
        fills[f"neg_flow_{n}"] = 0.0
    return out.fillna(fills)


def orderflow_hit_rate(trades: DataFrame, windows: Sequence[int] = (1, 2, 5, 10)) -> DataFrame:
    """How often the previous trade's flow sign matches the next trade's side, per n."""
    f = orderflow(trades, windows)
    prev = f.select(*INSTRUMENT, (F.col("idx") + 1).alias("idx"),
                    *[F.col(f"flow_{n}").alias(f"prev_{n}") for n in windows])
    cur = f.where(F.col("side").isNotNull()).select(*INSTRUMENT, "idx", "side")
    j = cur.join(prev, [*INSTRUMENT, "idx"])
    side = F.when(F.col("side") == "buy", 1).when(F.col("side") == "sell", -1).otherwise(0)
    parts = []
    for n in windows:
        p = F.col(f"prev_{n}")
        parts.append(F.struct(F.lit(n).alias("n"),
                              (p == 0).alias("neutral"),
                              ((p != 0) & (F.signum(p) == side)).alias("matched")))
    x = j.select(*INSTRUMENT, F.explode(F.array(*parts)).alias("h"))
    g = x.groupBy(*INSTRUMENT, F.col("h.n").cast("int").alias("n")).agg(
        F.count_if(F.col("h.matched")).alias("matched"),
        F.count_if(~F.col("h.matched") & ~F.col("h.neutral")).alias("unmatched"),
        F.count_if(F.col("h.neutral")).alias("neutral"))
    total = F.col("matched") + F.col("unmatched")
    return g.withColumn("hit_rate", F.when(total > 0, F.col("matched") / total))


def _last_by_seq(trades: DataFrame, n: int) -> DataFrame:
    """For each trade in time order, the decayed sum ``_s`` over the ``n`` highest seqs up to then, as of its whole second ``_c``.

    A late trade has a lower seq than some that happened before it.  Each hour needs
    only the ``n`` highest seqs of all hours before it, so hours are separate tasks.
    """
    fields = ["seq", "_us", "_c", "_v"]
    t = trades.select(*INSTRUMENT, F.expr(f"unix_micros(time) div {HOUR_US}").alias("hour"), "seq", F.unix_micros("time").alias("_us"),
                      F.expr("(unix_micros(time) + 999999) div 1000000").alias("_c"), "_v")
    newest = Window.partitionBy(*INSTRUMENT, "hour").orderBy(F.desc("seq"))
    tops = t.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= n).drop("_r")

    def carry(batches):
        """Each hour's rows come together; hand the highest seqs so far on to the next hour."""
        key, hour, held = None, None, []
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in (*INSTRUMENT, "hour", *fields))):
                if row[:2] != key:
                    key, hour, held = row[:2], row[2], []
                elif row[2] != hour:
                    hour, held = row[2], heapq.nlargest(n, held)
                    out += [(*key, hour, *r) for r in held]
                held.append(row[3:])
            yield _batch(out, (*INSTRUMENT, "hour", *fields))

    def sums(batches):
        """Trades in time order, after the rows handed on to their hour."""
        key, held = None, []
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in (*INSTRUMENT, "hour", *fields, "_before"))):
                if row[:3] != key:
                    key, held = row[:3], []
                _, _, _, seq, us, second, value, before = row
                heapq.heappush(held, (seq, second, value))
                if len(held) > n:
                    heapq.heappop(held)
                if not before:
                    out.append((*key[:2], seq, us, second, sum(v * math.exp((c - second) / 60.0) for _, c, v in held)))
            yield _batch(out, (*INSTRUMENT, "seq", "_us", "_c", "_s"))

    def ordered(rows: DataFrame, keys: list[str], *order) -> DataFrame:
        return rows.repartition(*keys).sortWithinPartitions(*keys, *order)

    before = ordered(tops, INSTRUMENT, "hour").mapInArrow(carry, _schema("hour", *fields)).withColumn("_before", F.lit(True))
    both = t.withColumn("_before", F.lit(False)).unionByName(before)
    return ordered(both, [*INSTRUMENT, "hour"], F.desc("_before"), "_us", "seq").mapInArrow(sums, _schema("seq", "_us", "_c", "_s"))


_TYPES = {"exchange": pa.string(), "symbol": pa.string(), "_v": pa.float64(), "_s": pa.float64()}


def _batch(rows: list[tuple], names: Sequence[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES.get(name, pa.int64())) for name, c in zip(names, columns)], names=list(names))


def _schema(*names: str) -> str:
    return "exchange string, symbol string, " + ", ".join(f"{c} {'double' if c in _TYPES else 'bigint'}" for c in names)


def orderflow_on_grid(trades: DataFrame, unit: int = 60, n: int = 10) -> DataFrame:
    """Decayed flow of the last n trades (by seq) at or before each grid time, aged to the grid time.

    Grid times are whole seconds, so a trade's age at g is ``g - ceil(t)``
    seconds and the decay factors: flow(g) = exp(-(g - ceil(t_k)) / 60) * S_k,
    where k is the latest trade at or before g and S_k sums the terms of the
    last n trades up to then relative to ceil(t_k).  Each trade then emits the grid points up to
    the next trade directly; the grid is never sorted or joined.
    """
    step = unit * 1_000_000
    t = materialize(_last_by_seq(_signed_notional(trades), n))
    t = running_index(t, INSTRUMENT, ["_us", "seq"], F.expr(f"_us div {HOUR_US}"))
    nxt = t.select(*INSTRUMENT, (F.col("idx") - 1).alias("idx"), F.col("_us").alias("_next"))
    span = t.groupBy(*INSTRUMENT).agg(F.min("_us").alias("_t0"), F.max("_us").alias("_t1"))
    span = span.withColumn("_g0", F.floor(F.col("_t0") / step).cast("long") * step) \
        .withColumn("_g1", F.ceil(F.col("_t1") / step).cast("long") * step)
    own = t.join(nxt, [*INSTRUMENT, "idx"], "left").join(span, INSTRUMENT)
    first = F.ceil(F.col("_us") / step).cast("long") * step
    last = F.when(F.col("_next").isNull(), F.col("_g1")).otherwise(
        F.floor((F.col("_next") - 1) / step).cast("long") * step)
    own = own.select(*INSTRUMENT, "_s", "_c", first.alias("_a"), F.least(last, F.col("_g1")).alias("_b"))
    own = own.where("_a <= _b")
    chunk = max(1, HOUR_US // step) * step
    own = own.select("*", F.explode(F.sequence("_a", "_b", F.lit(chunk).cast("long"))).alias("_c0"))
    pts = own.select(*INSTRUMENT, "_s", "_c", F.explode(F.sequence(
        F.col("_c0"), F.least(F.col("_b"), F.col("_c0") + chunk - step), F.lit(step).cast("long"))).alias("_g"))
    flows = pts.select(*INSTRUMENT, F.timestamp_micros("_g").alias("grid_time"),
                       (F.col("_s") * F.exp(-(F.col("_g") / 1_000_000 - F.col("_c")) / 60.0)).alias("flow"))
    # A grid point before an instrument's first trade (at most one) has no trades behind it.
    before = span.where(F.col("_g0") < F.col("_t0")).select(
        *INSTRUMENT, F.timestamp_micros("_g0").alias("grid_time"), F.lit(0.0).alias("flow"))
    return flows.unionByName(before)


def spread_change_rate(deltas: DataFrame) -> DataFrame:
    """Spread changes per active minute and the mid at the first change two active minutes later."""
    no_trades = deltas.select(*INSTRUMENT, "seq").where("false")  # they only set a flag that isn't used here
    x = (classified_book(deltas, no_trades).where(F.col("update") == "spread")
         .withColumn("minute", F.date_trunc("minute", "local_time")))
    mid = (F.col("best_bid") + F.col("best_ask")) / 2
    g = x.groupBy(*INSTRUMENT, "minute").agg(F.count(F.lit(1)).alias("changes"),
                                             F.min_by(mid, F.col("seq")).alias("first_mid"))
    # The mid two active minutes later: a skew-safe neighbour over the active minutes.
    x = neighbour(g, INSTRUMENT, ["minute"], ["first_mid"], F.expr("unix_seconds(minute) div 86400"), offset=2)
    return x.withColumnRenamed("next_first_mid", "future_mid")


def midprice_dataset(bbo: DataFrame, seconds: int = 10, horizon: int = 6) -> DataFrame:
    """Per bucket: mean mid, update count, change from the previous bucket and the mean mid ``horizon`` ahead.

    Missing buckets are simply absent; the previous and future buckets are
    looked up by bucket number with equi-joins, so gaps yield NULLs and the
    row is dropped, exactly as on a dense grid.
    """
    step = seconds * 1_000_000
    b = F.floor(F.unix_micros("local_time") / step).cast("long")
    mid = (F.col("best_bid") + F.col("best_ask")) / 2
    g = bbo.groupBy(*INSTRUMENT, b.alias("b")).agg(F.avg(mid).alias("mean_mid"), F.count(F.lit(1)).alias("updates"))
    # One row per bucket, read by three joins (and by fit and evaluation): computed once.
    g = materialize(g)
    prev = g.select(*INSTRUMENT, (F.col("b") + 1).alias("b"), F.col("mean_mid").alias("_prev"))
    fut = g.select(*INSTRUMENT, (F.col("b") - horizon).alias("b"), F.col("mean_mid").alias("target"))
    j = g.join(prev, [*INSTRUMENT, "b"], "left").join(fut, [*INSTRUMENT, "b"], "left")
    out = j.select(*INSTRUMENT, F.timestamp_micros(F.col("b") * step).alias("bucket"), "mean_mid", "updates",
                   (F.try_divide(F.col("mean_mid"), F.col("_prev")) - 1).alias("pct_change"), "target")
    return out.dropna()


def split_train_test(dataset: DataFrame, test: float = 0.5) -> DataFrame:
    """Chronological split per instrument: the first floor(n * (1 - test)) buckets train."""
    w = Window.partitionBy(*INSTRUMENT).orderBy("bucket")
    n = F.count(F.lit(1)).over(Window.partitionBy(*INSTRUMENT))
    x = dataset.withColumn("_rn", F.row_number().over(w)).withColumn("_n", n)
    return x.withColumn("is_train", F.col("_rn") <= F.floor(F.col("_n") * (1 - test))).drop("_rn", "_n")


def fit_midprice(dataset: DataFrame, test: float = 0.5) -> DataFrame:
    """OLS with intercept, target ~ mean_mid + pct_change, from centred per-instrument moments."""
    tr = split_train_test(dataset, test).where("is_train")
    m = tr.groupBy(*INSTRUMENT).agg(
        F.count(F.lit(1)).alias("n_train"), F.avg("mean_mid").alias("m1"), F.avg("pct_change").alias("m2"),
        F.avg("target").alias("my"), F.covar_pop("mean_mid", "mean_mid").alias("s11"),
        F.covar_pop("pct_change", "pct_change").alias("s22"), F.covar_pop("mean_mid", "pct_change").alias("s12"),
        F.covar_pop("mean_mid", "target").alias("s1y"), F.covar_pop("pct_change", "target").alias("s2y"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    ok = (F.col("n_train") >= 3) & (F.abs(det) > F.lit(1e-12) * F.col("s11") * F.col("s22"))
    fit = m.where(ok).select(*INSTRUMENT, b1.alias("coef_mid"), b2.alias("coef_pct"), "m1", "m2", "my", "n_train")
    return fit.select(*INSTRUMENT, (F.col("my") - F.col("coef_mid") * F.col("m1") - F.col("coef_pct") * F.col("m2"))
                      .alias("intercept"), "coef_mid", "coef_pct", "n_train")


def evaluate_midprice(dataset: DataFrame, model: DataFrame, test: float = 0.5) -> DataFrame:
    """Test-set R², MAE, MAPE and the MAE of predicting no change, per instrument."""
    te = split_train_test(dataset, test).where(~F.col("is_train")).join(model, INSTRUMENT)
    pred = F.col("intercept") + F.col("coef_mid") * F.col("mean_mid") + F.col("coef_pct") * F.col("pct_change")
    te = te.withColumn("_err", F.col("target") - pred)
    g = te.groupBy(*INSTRUMENT).agg(
        F.count(F.lit(1)).alias("n_test"), F.sum(F.col("_err") * F.col("_err")).alias("_sse"),
        (F.var_pop("target") * F.count(F.lit(1))).alias("_sst"), F.avg(F.abs("_err")).alias("mae"),
        F.avg(F.abs("_err") / F.abs("target")).alias("_mape"),
        F.avg(F.abs(F.col("target") - F.col("mean_mid"))).alias("mae_no_change"))
    return g.select(*INSTRUMENT, "n_test", (1 - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"), "mae",
                    (F.col("_mape") * 100).alias("mape"), "mae_no_change")


def book_bbo(deltas: DataFrame) -> DataFrame:
    """Best levels after every message, with local receipt time (input of the studies here)."""
    return replay_book(deltas, totals=False).select(*INSTRUMENT, "seq", "time", "local_time", "best_bid", "best_bid_size",
                                      "best_ask", "best_ask_size")
