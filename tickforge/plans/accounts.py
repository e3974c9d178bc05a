"""Account monitoring: positions, wallets, account summary, market-making stats, orders and fills.

Captured REST polls hold venue JSON; each endpoint is parsed with a declared
schema, so a truncated or failed payload turns into NULLs and is filtered out
instead of failing the job.  Running state (positions from fills, open orders)
is expressed with window functions per account key.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions.json_text import parse_whole
from tickforge.functions.symbols import contract_calendar, map_instruments
from tickforge.session import materialize, scratch_path
from tickforge.sources.lake import latest_version, save_version
from tickforge.sources.tables import read_table

POSITION = ("future string, side string, entryPrice double, netSize double, openSize double, size double, "
            "cost double, estimatedLiquidationPrice double, recentPnl double, unrealizedPnl double, "
            "realizedPnl double, recentAverageOpenPrice double, recentBreakEvenPrice double")
BALANCE = "coin string, free double, total double, usdValue double"
ACCOUNT = ("totalAccountValue double, totalPositionSize double, collateral double, freeCollateral double, "
           "pnl struct<today: map<string, double>, totalPnl: map<string, double>>")
DAY_STATS = "market string, date string, atBboFractionPassed double, nearBboFractionPassed double"
MONTH_STATS = "market string, atBboFracPassed double, nearBboFracPassed double"
RESULT_SCHEMAS = {
    "positions": f"array<struct<{POSITION}>>",
    "balances": f"array<struct<{BALANCE}>>",
    "account": f"struct<{ACCOUNT}>",
    "mm_stats_day": f"array<struct<{DAY_STATS}>>",
    "mm_stats_month": f"array<struct<{MONTH_STATS}>>",
}
MM_AS_OF = dt.datetime(2025, 2, 16, 18, 45)


def successful_polls(polls: DataFrame, endpoint: str) -> DataFrame:
    """Polls of one endpoint whose payload is valid JSON reporting success, with ``result`` typed.

    Spark keeps partial results from malformed JSON, so a truncated payload
    could still read as successful; validity is checked on its own with a
    corrupt-record column before the result is parsed.
    """
    check = F.from_json("payload", "success boolean, _corrupt string",
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    body = F.from_json("payload", f"result {RESULT_SCHEMAS[endpoint]}")
    parsed = polls.where(F.col("endpoint") == endpoint).withColumn("_check", check)
    return (parsed.where(F.col("_check._corrupt").isNull() & (F.col("_check.success") == F.lit(True)))
            .select("poll_id", "poll_time", "subaccount", "endpoint", body["result"].alias("result")))


def latest_poll(polls: DataFrame, keys=("subaccount",)) -> DataFrame:
    """The latest poll per key by poll_time, ties by poll_id (one aggregation, no window)."""
    cols = [c for c in polls.columns if c not in keys]
    best = polls.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct("poll_time", "poll_id")).alias("p"))
    return best.select(*keys, *[F.col(f"p.{c}").alias(c) for c in cols])


def position_rows(polls: DataFrame) -> DataFrame:
    return (successful_polls(polls, "positions")
            .select("poll_id", "poll_time", "subaccount", F.explode("result").alias("p")))


def position_snapshot(polls: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every non-flat position of every successful positions poll, rounded, with house names."""
    p = position_rows(polls).where(F.col("p.netSize") != 0)
    names = map_instruments(p.select(F.col("p.future").alias("name")).distinct(), calendar)
    def r5(c):
        return F.bround(F.col(f"p.{c}"), 5)

    def r2(c):
        return F.bround(F.col(f"p.{c}"), 2)

    out = p.select(
        "poll_id", "poll_time", "subaccount", F.col("p.future").alias("market"), F.col("p.side").alias("side"),
        F.col("p.netSize").alias("net_size"), r5("entryPrice").alias("entry_price"), r5("cost").alias("cost"),
        r2("estimatedLiquidationPrice").alias("estimated_liquidation_price"),
        F.when(F.col("p.recentPnl") != 0, r2("recentPnl")).alias("recent_pnl"),
        r2("unrealizedPnl").alias("unrealized_pnl"), r2("realizedPnl").alias("realized_pnl"),
        r5("recentAverageOpenPrice").alias("recent_average_open_price"),
        r5("recentBreakEvenPrice").alias("recent_break_even_price"))
    out = out.join(F.broadcast(names.withColumnRenamed("name", "market")), "market", "left")
    return out.select("poll_id", "poll_time", "subaccount", "market", "instrument", "side", "net_size",
                      "entry_price", "cost", "estimated_liquidation_price", "recent_pnl", "unrealized_pnl",
                      "realized_pnl", "recent_average_open_price", "recent_break_even_price")


def wallet_snapshot(polls: DataFrame) -> DataFrame:
    """Latest wallet per subaccount, one row per coin with a non-zero total, cents rounding."""
    last = latest_poll(successful_polls(polls, "balances"))
    coins = last.select("subaccount", "poll_time", F.explode("result").alias("b"))
    def cents(c):
        return F.bround(F.coalesce(F.col(f"b.{c}"), F.lit(0.0)), 2)

    return (coins.where(F.coalesce(F.col("b.total"), F.lit(0.0)) != 0)
            .select("subaccount", F.col("b.coin").alias("coin"), cents("free").alias("free"),
                    cents("total").alias("total"), cents("usdValue").alias("usd_value"), "poll_time"))


def merge_positions(stored: DataFrame | None, polls: DataFrame) -> DataFrame:
    """Apply one successful positions poll per subaccount to the stored table.

    Stored markets that a poll does not list are deleted, all of them when its
    list is empty; subaccounts without a poll stay as they are.
    """
    rows = polls.select("subaccount", "poll_time", F.explode("result").alias("p")).select(
        "subaccount", F.col("p.future").alias("market"), F.abs("p.netSize").alias("size"),
        F.col("p.side").alias("side"), F.col("p.entryPrice").alias("avg_price"), "poll_time")
    if stored is None:
        return rows
    return stored.join(polls.select("subaccount").distinct(), "subaccount", "left_anti").unionByName(rows)


def reconcile_positions(polls: DataFrame) -> DataFrame:
    """Stored positions after applying every poll in time order.

    Each poll replaces the subaccount's stored markets with the markets it
    lists, so the final table equals each subaccount's latest poll; computing
    it that way needs one aggregation instead of a sequential merge.
    """
    last = latest_poll(successful_polls(polls, "positions"))
    return merge_positions(None, last)


POSITION_TABLE = "subaccount string, market string, size double, side string, avg_price double, poll_time timestamp"


def update_positions(polls: DataFrame, table: str) -> DataFrame:
    """Merge the latest successful polls into the stored position ``table`` and return it.

    A poll that isn't newer than what is stored for its subaccount changes nothing.
    """
    spark = polls.sparkSession
    stored, version = latest_version(spark, table, POSITION_TABLE)
    last = latest_poll(successful_polls(polls, "positions"))
    if stored is not None:
        known = stored.groupBy("subaccount").agg(F.max("poll_time").alias("_known"))
        last = last.join(known, "subaccount", "left").where(F.col("_known").isNull() | (F.col("poll_time") > F.col("_known"))).drop("_known")
    save_version(merge_positions(stored, last), table, version)
    return latest_version(spark, table, POSITION_TABLE)[0]


def _sum_values(m: Column) -> Column:
    return F.aggregate(F.map_values(m), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def account_summary(polls: DataFrame) -> DataFrame:
    """Per subaccount (blank shown as Main) and in total: value, size, collateral and P&L."""
    last = latest_poll(successful_polls(polls, "account"))
    rows = last.select(
        F.when(F.col("subaccount") == "", "Main").otherwise(F.col("subaccount")).alias("subaccount"),
        F.col("result.totalAccountValue").alias("account_value"),
        F.col("result.totalPositionSize").alias("position_size"),
        F.col("result.collateral").alias("collateral"), F.col("result.freeCollateral").alias("free_collateral"),
        F.coalesce(_sum_values(F.col("result.pnl.today")), F.lit(0.0)).alias("today_pnl"),
        F.coalesce(_sum_values(F.col("result.pnl.totalPnl")), F.lit(0.0)).alias("total_pnl"))
    figures = ["account_value", "position_size", "collateral", "free_collateral", "today_pnl", "total_pnl"]
    rolled = rows.rollup("subaccount").agg(*[F.sum(c).alias(c) for c in figures], F.grouping("subaccount").alias("g"))
    total = F.col("g") == 1
    return rolled.select(
        F.when(total, "Total").otherwise(F.col("subaccount")).alias("subaccount"),
        *[(F.when(total & F.lit(c == "position_size"), F.bround(c, 4)).otherwise(F.bround(c, 2))).alias(c)
          for c in figures])


def possible_snapshots(as_of: dt.datetime) -> tuple[int, int]:
    today = 2 * as_of.hour + (1 if as_of.minute > 30 else 0)
    return today, 48 * (as_of.day - 1) + today


def market_making_stats(polls: DataFrame, as_of: dt.datetime = MM_AS_OF) -> DataFrame:
    """Summed pass fractions per market over subaccounts, and the snapshot counts they imply."""
    cutoff = polls.where(F.col("poll_time") <= F.lit(as_of))
    day = latest_poll(successful_polls(cutoff, "mm_stats_day")).select(F.explode("result").alias("s"))
    month = latest_poll(successful_polls(cutoff, "mm_stats_month")).select(F.explode("result").alias("s"))
    d = day.groupBy(F.col("s.market").alias("market")).agg(
        F.sum("s.nearBboFractionPassed").alias("day_deep"), F.sum("s.atBboFractionPassed").alias("day_bbo"))
    m = month.groupBy(F.col("s.market").alias("market")).agg(
        F.sum("s.nearBboFracPassed").alias("month_deep"), F.sum("s.atBboFracPassed").alias("month_bbo"))
    today, month_total = possible_snapshots(as_of)
    j = d.join(m, "market", "full_outer")
    return j.select("market", "day_deep", "day_bbo", "month_deep", "month_bbo",
                    (F.col("day_deep") * today).alias("day_deep_snapshots"),
                    (F.col("day_bbo") * today).alias("day_bbo_snapshots"),
                    (F.col("month_deep") * month_total).alias("month_deep_snapshots"),
                    (F.col("month_bbo") * month_total).alias("month_bbo_snapshots"))


def market_making_targets(stats: DataFrame, as_of: dt.datetime = MM_AS_OF) -> DataFrame:
    """Daily snapshot targets that keep the month's deep (50 %) and BBO (15 %) goals reachable."""
    import calendar as cal
    days = cal.monthrange(as_of.year, as_of.month)[1]
    days_left = max(1, days - as_of.day)
    # Goals in exact decimals so that whole-number quotients do not round up.
    deep = F.lit(Decimal(48 * days) * Decimal("0.50"))
    bbo = F.lit(Decimal(48 * days) * Decimal("0.15"))

    def target(goal: Column, done: str) -> Column:
        gap = goal.cast("double") - F.coalesce(F.col(done), F.lit(0.0))
        q = F.ceil(F.bround(gap / days_left, 9))
        return F.greatest(F.lit(0), q).cast("int")

    return stats.select("market", target(deep, "month_deep_snapshots").alias("ui_deep"),
                        target(bbo, "month_bbo_snapshots").alias("ui_bbo"),
                        target(deep + 10, "month_deep_snapshots").alias("day_deep"),
                        target(bbo + 5, "month_bbo_snapshots").alias("day_bbo"))


def market_making_readings(polls: DataFrame) -> DataFrame:
    """Deep and BBO figures of every market in every successful day-statistics poll."""
    r = successful_polls(polls, "mm_stats_day").select(
        "poll_id", "poll_time", F.to_date("poll_time").alias("day"), F.explode("result").alias("s"))
    return r.select("poll_id", "poll_time", "day", F.col("s.market").alias("market"),
                    F.col("s.nearBboFractionPassed").alias("deep"), F.col("s.atBboFractionPassed").alias("bbo"))


def market_making_alerts(polls: DataFrame) -> DataFrame:
    """Per market and UTC day: alert when the last three distinct readings rise in both deep and BBO."""
    r = market_making_readings(polls)
    w = Window.partitionBy("market", "day").orderBy("poll_time", "poll_id")
    same = (F.col("deep").eqNullSafe(F.lag("deep").over(w)) & F.col("bbo").eqNullSafe(F.lag("bbo").over(w)))
    kept = r.withColumn("_dup", F.coalesce(same, F.lit(False))).where(~F.col("_dup"))
    d1, d2 = F.lag("deep", 1).over(w), F.lag("deep", 2).over(w)
    b1, b2 = F.lag("bbo", 1).over(w), F.lag("bbo", 2).over(w)
    k = kept.select("market", "poll_time", d2.alias("deep_0"), d1.alias("deep_1"), F.col("deep").alias("deep_2"),
                    b2.alias("bbo_0"), b1.alias("bbo_1"), F.col("bbo").alias("bbo_2"))
    rising = ((F.col("deep_0") < F.col("deep_1")) & (F.col("deep_1") < F.col("deep_2"))
              & (F.col("bbo_0") < F.col("bbo_1")) & (F.col("bbo_1") < F.col("bbo_2")))
    return k.where(rising)


# Orders and fills.

def unique_updates(updates: DataFrame) -> DataFrame:
    return updates.dropDuplicates(["update_id"])


def open_orders(updates: DataFrame, as_of=None) -> DataFrame:
    """Open orders per subaccount as of ``as_of``.

    The last snapshot (rows sharing a time) replaces the subaccount's set;
    later non-snapshot updates upsert by order id, 'closed' removes.  Found
    by aggregation: only the last snapshot and what follows it matter.
    """
    u = unique_updates(updates)
    if as_of is not None:
        u = u.where(F.col("time") <= F.lit(as_of).cast("timestamp"))
    snaps = u.where("is_snapshot").groupBy("subaccount").agg(
        F.max(F.struct("time", "update_id")).alias("last"))
    snap_time = snaps.select("subaccount", F.col("last.time").alias("snap_time"))
    # Rows of the last snapshot, then every later non-snapshot update.
    j = u.join(snap_time, "subaccount", "left")
    first_id = (j.where(F.col("is_snapshot") & (F.col("time") == F.col("snap_time")))
                .groupBy("subaccount").agg(F.min("update_id").alias("snap_id")))
    j = j.join(first_id, "subaccount", "left")
    after = F.col("snap_time").isNull() | (F.struct("time", "update_id") > F.struct("snap_time", "snap_id"))
    live = j.where((F.col("is_snapshot") & (F.col("time") == F.col("snap_time")))
                   | (~F.col("is_snapshot") & after))
    cols = ["market", "side", "status", "price", "size", "remaining_size", "time", "is_snapshot"]
    last = live.groupBy("subaccount", "order_id").agg(
        F.max_by(F.struct(*cols), F.struct("time", "update_id")).alias("o"))
    keep = ~((F.col("o.status") == "closed") & ~F.col("o.is_snapshot"))
    return last.where(keep).select("subaccount", "order_id", *[F.col(f"o.{c}").alias(c) for c in cols[:-1]])


def unique_fills(fills: DataFrame) -> DataFrame:
    """One row per fill id with its parsed time."""
    return fills.dropDuplicates(["fill_id"]).withColumn("ts", F.try_to_timestamp(F.col("time")))


def running_position(fills: DataFrame) -> DataFrame:
    """Net size (exact decimal), signed notional and average price after every fill.

    The notional starts anew after each fill that leaves the position exactly
    flat.  Running sums are split by hour buckets, so one busy account and
    market does not land in a single task.  The net sizes are stored once,
    as they tell where the second pass starts anew.
    """
    from tickforge.operators.scan import running_total, segmented_total

    sign = F.when(F.col("side") == "buy", 1).when(F.col("side") == "sell", -1).otherwise(0)
    key = ["subaccount", "market"]
    order = ["ts", "fill_id"]
    bucket = F.expr("unix_micros(ts) div 3600000000")
    x = unique_fills(fills).select("fill_id", *key, "ts", "price",
                                   (sign * F.col("size").cast("decimal(38,8)")).cast("decimal(38,8)").alias("signed"))
    x = materialize(running_total(x, key, order, F.col("signed"), bucket, "net"))
    flat = F.col("net") == 0
    x = segmented_total(x, key, order, F.col("price") * F.col("signed").cast("double"), flat, bucket, "notional")
    notional = F.col("notional")
    return x.select("fill_id", "subaccount", "market", F.col("net").cast("decimal(38,8)").alias("net_size"),
                    F.when(flat, 0.0).otherwise(notional).alias("notional"),
                    F.when(flat, 0.0).otherwise(notional / F.col("net").cast("double")).alias("avg_price"),
                    "ts")


def position_summary(fills: DataFrame) -> DataFrame:
    """Current position per subaccount and market from all fills."""
    rp = running_position(fills)
    last = rp.groupBy("subaccount", "market").agg(
        F.max_by(F.struct("net_size", "notional", "avg_price"), F.struct("ts", "fill_id")).alias("p"),
        F.count(F.lit(1)).alias("fill_count"), F.max("ts").alias("last_fill_time"))
    side = (F.when(F.col("p.net_size") > 0, "buy").when(F.col("p.net_size") < 0, "sell").otherwise("flat"))
    return last.select("subaccount", "market", F.col("p.net_size").alias("net_size"),
                       F.col("p.notional").alias("notional"), F.col("p.avg_price").alias("avg_price"),
                       side.alias("side"), "fill_count", "last_fill_time")


def idle_market_alerts(updates: DataFrame, start=dt.datetime(2025, 2, 3), every: int = 2400) -> DataFrame:
    """Markets with no open order and no close in the last ``every`` seconds, on a fixed check grid.

    State is per UTC day.  An order is open from an update with status new or
    open until its next update that day; the checks each such interval covers
    are enumerated (at most a day's worth per update), so the job is
    equi-joins, an anti-join and a per-market-day window.
    """
    spark = updates.sparkSession
    u = unique_updates(updates).where(~F.col("is_snapshot"))
    t0 = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    step = every * 1_000_000
    last_t = updates.agg(F.max(F.unix_seconds("time")).alias("t")).first()["t"]
    n_checks = 0 if last_t is None else max(0, (last_t - t0) // every + 1)
    checks = spark.range(n_checks).select(F.timestamp_seconds(F.lit(t0) + F.col("id") * every).alias("check_time"))
    markets = updates.select("market").distinct()
    u = u.withColumn("day", F.to_date("time"))
    w = Window.partitionBy("subaccount", "order_id", "day").orderBy("time", "update_id")
    day_end_us = F.unix_micros(F.to_timestamp(F.date_add("day", 1)))
    end_us = F.coalesce(F.unix_micros(F.lead("time").over(w)), day_end_us)
    def rel(c):
        return c - F.lit(t0 * 1_000_000)

    first_k = F.floor((rel(F.unix_micros("time")) + step - 1) / step).cast("long")
    last_k = (F.floor((rel(end_us) + step - 1) / step) - 1).cast("long")
    spans = u.select("market", "status", first_k.alias("k0"), last_k.alias("k1"))
    opened = (spans.where(F.col("status").isin("new", "open") & (F.col("k0") <= F.col("k1")))
              .select("market", F.explode(F.sequence("k0", "k1")).alias("k")).distinct()
              .select("market", F.timestamp_seconds(F.lit(t0) + F.col("k") * every).alias("check_time")))
    # The check grid is bounded by the data span (one row per 40 minutes).
    quiet = markets.crossJoin(F.broadcast(checks)).join(opened, ["market", "check_time"], "left_anti")
    marks = quiet.select("market", F.to_date("check_time").alias("day"), F.col("check_time").alias("t"),
                         F.lit(None).cast("timestamp").alias("close_time"), F.lit(1).alias("_check"))
    closes = u.where(F.col("status") == "closed").select(
        "market", "day", F.col("time").alias("t"), F.col("time").alias("close_time"), F.lit(0).alias("_check"))
    wl = (Window.partitionBy("market", "day").orderBy("t", "_check")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marks = marks.unionByName(closes).withColumn(
        "last_close_time", F.last("close_time", ignorenulls=True).over(wl))
    late = (F.unix_micros("t") - F.unix_micros("last_close_time")) / 1e6
    out = marks.where("_check = 1").select(F.col("t").alias("check_time"), "market", "last_close_time",
                                            late.alias("seconds_late"))
    return out.where(F.col("last_close_time").isNull() | (F.col("seconds_late") > every))


# Jobs over a table folder.

def position_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Tidy non-flat positions of every positions poll."""
    return position_snapshot(read_table(spark, root, "account_polls"), contract_calendar(spark))


def wallet_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest wallet per subaccount."""
    return wallet_snapshot(read_table(spark, root, "account_polls"))


def reconcile_positions_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored position table after every poll."""
    return update_positions(read_table(spark, root, "account_polls"), scratch_path(spark, "positions"))


def account_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Account overview per subaccount and in total."""
    return account_summary(read_table(spark, root, "account_polls"))


def market_making_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Market-making progress per market at the default time."""
    return market_making_stats(read_table(spark, root, "account_polls"))


def market_making_targets_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily market-making targets per market."""
    return market_making_targets(market_making_stats_job(spark, root))


def market_making_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rising market-making readings per market and day."""
    return market_making_alerts(read_table(spark, root, "account_polls"))


def open_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Open orders at the latest update time."""
    return open_orders(read_table(spark, root, "order_updates"))


def running_position_job(spark: SparkSession, root: str) -> DataFrame:
    """Running position after every fill."""
    return running_position(read_table(spark, root, "fills")).drop("ts")


def idle_market_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Idle-market alerts on the 2400 s check grid."""
    return idle_market_alerts(read_table(spark, root, "order_updates"))


# Publishing and dashboards.

def to_envelopes(snapshot: DataFrame) -> DataFrame:
    """Position rows as channel envelopes: ``positions:<subaccount>`` and JSON data with a date."""
    sub = F.when(F.col("subaccount") == "", "Main").otherwise(F.col("subaccount"))
    date = F.concat(F.date_format("poll_time", "dd/MM/yyyy HH:mm:ss"), F.lit(" UTC"))
    data = F.struct(*[F.col(c) for c in snapshot.columns])
    return snapshot.select(F.concat(F.lit("positions:"), sub).alias("channel"), "poll_id", "market",
                           F.to_json(F.struct(data.alias("data"), date.alias("date"))).alias("payload"))


def latest_by_channel(polls: DataFrame) -> DataFrame:
    """Newest valid payload of every ``public:<endpoint>:<subaccount>`` channel; those that report a failure are skipped."""
    body = parse_whole("payload")
    failed = F.coalesce(F.try_variant_get(body, "$.success", "boolean") == F.lit(False), F.lit(False))
    env = polls.where(body.isNotNull() & ~failed).select(
        F.concat(F.lit("public:"), F.col("endpoint"), F.lit(":"), F.col("subaccount")).alias("channel"),
        F.col("poll_time").alias("time"), "poll_id", "payload")
    last = env.groupBy("channel").agg(F.max_by(F.struct("time", "poll_id", "payload"),
                                               F.struct("time", "poll_id")).alias("p"))
    return last.select("channel", "p.time", "p.poll_id", "p.payload")


def browse_table(df: DataFrame, text: str = "btc", sort: str = "price", descending: bool = True,
                 page: int = 1, size: int = 25, tie: str = "update_id") -> DataFrame:
    """Case-insensitive search on every column, stable sort and one page (a bounded top-k)."""
    rendered = F.lower(F.concat_ws("\u0001", *[F.col(c).cast("string") for c in df.columns]))
    hits = df.where(rendered.contains(text.lower()))
    order = [F.col(sort).desc_nulls_last() if descending else F.col(sort).asc_nulls_first(), F.col(tie).asc()]
    top = hits.orderBy(*order).limit(page * size)
    w = Window.orderBy(*order)
    ranked = top.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") > (page - 1) * size)


# Hedging.

def nine_significant(v: Column) -> Column:
    """Round a decimal half-even to 9 significant digits, as DECIMAL(20,8)."""
    digits = F.floor(F.log10(F.abs(v.cast("double")))) + 1
    out = F.lit(None).cast("decimal(38,18)")
    for d in range(12, -9, -1):
        scale = min(18, 9 - d)
        out = F.when(digits == d, F.bround(v, scale).cast("decimal(38,18)")).otherwise(out)
    return F.when(v == 0, F.lit(0).cast("decimal(38,18)")).otherwise(out).cast("decimal(20,8)")


def hedge_orders(requests: DataFrame, markets: DataFrame, polls: DataFrame, limit: float = 5000.0) -> DataFrame:
    """Validate hedge requests, resolve the market, check the position guard and emit IOC market intents.

    The position is taken as of the request: the latest successful positions
    poll of the subaccount at or before it (a carry-forward per subaccount).
    """
    from tickforge.operators.scan import carry_forward

    r = requests.dropDuplicates(["stream_id"])
    size = F.col("size").try_cast("decimal(38,18)")
    names = markets.select(F.trim("name").alias("symbol")).distinct().withColumn("_known", F.lit(True))
    r = r.join(F.broadcast(names), "symbol", "left")
    reason = (F.when(F.col("symbol").isNull() | F.col("size").isNull() | F.col("subaccount").isNull(), "missing_field")
              .when(size.isNull(), "bad_size")
              .when(~F.coalesce(F.col("side").isin("buy", "sell"), F.lit(False)), "bad_side")
              .when(F.col("_known").isNull(), "unknown_market")
              .when(size == 0, "zero_size"))
    r = r.withColumn("_reason", reason).withColumn("_size", size)
    pos = successful_polls(polls, "positions").select("subaccount", "poll_time", "poll_id")
    marks = pos.select("subaccount", F.col("poll_time").alias("t"), F.lit(0).alias("_req"), "poll_id",
                       F.lit(None).cast("string").alias("stream_id"))
    reqs = r.where(F.col("_reason").isNull()).select(
        "subaccount", F.col("received_time").alias("t"), F.lit(1).alias("_req"),
        F.lit(None).cast("long").alias("poll_id"), "stream_id")
    asof = carry_forward(marks.unionByName(reqs), ["subaccount"], ["t", "_req"], F.col("poll_id"), "_poll",
                         F.to_date("t"))
    asof = asof.where("_req = 1").select("stream_id", "_poll")
    rows = position_rows(polls).select(F.col("poll_id").alias("_poll"), F.col("p.future").alias("symbol"),
                                       (F.col("p.entryPrice") * F.col("p.netSize")).alias("_notional"))
    j = r.join(asof, "stream_id", "left").join(rows, ["_poll", "symbol"], "left")
    notional = F.when(F.col("_reason").isNull(), F.coalesce("_notional", F.lit(0.0)))
    final_reason = F.coalesce(F.col("_reason"), F.when(notional > limit, "notional_limit"))
    signed = F.when(F.col("side") == "buy", F.col("_size")).otherwise(-F.col("_size"))
    reached_market = F.col("_reason").isNull() | (F.col("_reason") == "zero_size")
    return j.select(
        "stream_id", "received_time", "subaccount",
        F.when(reached_market, F.col("symbol")).alias("market"),
        F.when(final_reason.isNull(), nine_significant(signed)).alias("signed_size"),
        notional.alias("notional"),
        F.when(final_reason.isNull(), "intent").otherwise("rejected").alias("status"),
        final_reason.alias("reason"),
        F.when(final_reason.isNull(), "market").alias("order_type"),
        F.when(final_reason.isNull(), "ioc").alias("time_in_force"))


def hedge_retries(requests: DataFrame, markets: DataFrame, polls: DataFrame, wait: int = 60, limit: float = 5000.0) -> DataFrame:
    """The second try of each hedge request that the position limit refused, ``wait`` seconds after it came in.

    The retry is decided like the request itself, by the position held at that time.
    """
    refused = hedge_orders(requests, markets, polls, limit).where(F.col("reason") == "notional_limit").select(
        "stream_id", F.col("notional").alias("first_notional"))
    later = F.col("received_time") + F.make_dt_interval(secs=F.lit(wait))
    again = hedge_orders(requests.join(refused, "stream_id", "left_semi").withColumn("received_time", later), markets, polls, limit)
    passed = F.col("status") == "intent"
    return again.join(refused, "stream_id").select(
        "stream_id", F.col("received_time").alias("retry_time"), "subaccount", "market", "first_notional",
        F.col("notional").alias("retry_notional"), "signed_size", F.when(passed, "intent").otherwise("failed").alias("status"),
        "order_type", "time_in_force")


# Spot positions from balances.

def balance_position(polls: DataFrame, fills: DataFrame) -> DataFrame:
    """Spot position per subaccount and coin at every balances poll.

    size = |total - starting total| (the first poll is the start), side by the
    sign of the drift, and avg_price = the unweighted mean price of the coin's
    spot fills since the fill side last flipped, as of the poll.
    """
    from tickforge.operators.scan import carry_forward, segmented_total

    keys, order, day = ["subaccount", "coin"], ["ts", "fill_id"], F.to_date("ts")
    bal = successful_polls(polls, "balances").select("subaccount", "poll_time", "poll_id",
                                                     F.explode("result").alias("b"))
    bal = bal.select("subaccount", "poll_time", "poll_id", F.col("b.coin").alias("coin"),
                     F.coalesce("b.total", F.lit(0.0)).alias("total"))
    start = bal.groupBy(*keys).agg(F.min_by("total", F.struct("poll_time", "poll_id")).alias("start"))
    bal = materialize(bal.join(start, keys))
    f = unique_fills(fills).where(F.col("market").rlike("[/_]")).select(
        "subaccount", F.regexp_extract("market", r"^([^/_]+)", 1).alias("coin"), "ts", "fill_id", "price", "side")
    # Sums and counts start anew where the side flips.  All running values are
    # split by day buckets, so a busy account and coin is not one task, and stored
    # once between steps, as each step reads its input for rows and for buckets.
    f = materialize(carry_forward(f, keys, order, F.struct("side"), "_prev", day, inclusive=False))
    flip = F.coalesce(F.col("side") != F.col("_prev.side"), F.lit(True))
    f = materialize(segmented_total(f, keys, order, F.coalesce("price", F.lit(0.0)), flip, day, "_psum", after=False))
    f = materialize(segmented_total(f, keys, order, F.col("price").isNotNull().cast("long"), flip, day, "_pn", after=False))
    f = f.withColumn("_avg", F.when(F.col("_pn") > 0, F.col("_psum") / F.col("_pn")))
    marks = f.select("subaccount", "coin", F.col("ts").alias("t"), F.lit(0).alias("_poll"), "_avg",
                     F.lit(None).cast("long").alias("poll_id"))
    pts = bal.select("subaccount", "coin", F.col("poll_time").alias("t"), F.lit(1).alias("_poll"),
                     F.lit(None).cast("double").alias("_avg"), "poll_id")
    asof = carry_forward(marks.unionByName(pts), ["subaccount", "coin"], ["t", "_poll"], F.col("_avg"), "avg_price",
                         F.to_date("t")).where("_poll = 1").select("subaccount", "coin", "poll_id", "avg_price")
    drift = F.col("total") - F.col("start")
    out = bal.join(asof, ["subaccount", "coin", "poll_id"], "left")
    return out.select("subaccount", "coin", "poll_id", "poll_time", F.abs(drift).alias("size"),
                      F.when(drift > 0, "buy").when(drift < 0, "sell").otherwise("flat").alias("side"),
                      F.coalesce("avg_price", F.lit(0.0)).alias("avg_price"))


def to_envelopes_job(spark: SparkSession, root: str) -> DataFrame:
    """Position snapshots as publishable channel envelopes."""
    return to_envelopes(position_snapshot_job(spark, root))


def latest_by_channel_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest payload of every public channel."""
    return latest_by_channel(read_table(spark, root, "account_polls"))


def browse_table_job(spark: SparkSession, root: str) -> DataFrame:
    """First page of order updates mentioning 'btc', by price descending."""
    u = read_table(spark, root, "order_updates")
    return browse_table(u).select("position", "update_id", "market", "subaccount", "status", "price")


def hedge_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Hedge requests turned into IOC market intents or reject reasons."""
    return hedge_orders(read_table(spark, root, "hedge_requests"), read_table(spark, root, "markets"),
                        read_table(spark, root, "account_polls"))


def balance_position_job(spark: SparkSession, root: str) -> DataFrame:
    """Spot positions from balance drift with the side-segment average fill price."""
    return balance_position(read_table(spark, root, "account_polls"), read_table(spark, root, "fills"))


def positions_job(spark: SparkSession, root: str) -> DataFrame:
    """Current position per subaccount and market from all fills."""
    return position_summary(read_table(spark, root, "fills"))


# Reference SQL (DuckDB) over a view named fills: running position after every fill.
RUNNING_POSITION_SQL = """
WITH f AS (
  SELECT DISTINCT ON (fill_id) * FROM fills ORDER BY fill_id
), x AS (
  SELECT fill_id, subaccount, market, price, CAST(time AS TIMESTAMPTZ) AS ts,
    CAST(CASE side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 ELSE 0 END AS DECIMAL(38,8))
      * CAST(size AS DECIMAL(38,8)) AS signed
  FROM f
), y AS (
  SELECT *, sum(signed) OVER w AS net, sum(price * CAST(signed AS DOUBLE)) OVER w AS cum_notional
  FROM x WINDOW w AS (PARTITION BY subaccount, market ORDER BY ts, fill_id ROWS UNBOUNDED PRECEDING)
), z AS (
  SELECT *, last_value(CASE WHEN net = 0 THEN cum_notional END IGNORE NULLS) OVER (
    PARTITION BY subaccount, market ORDER BY ts, fill_id ROWS UNBOUNDED PRECEDING) AS at_flat
  FROM y
)
SELECT fill_id, subaccount, market, CAST(net AS DECIMAL(38,8)) AS net_size,
  CASE WHEN net = 0 THEN 0.0 ELSE cum_notional - coalesce(at_flat, 0.0) END AS notional,
  CASE WHEN net = 0 THEN 0.0 ELSE (cum_notional - coalesce(at_flat, 0.0)) / CAST(net AS DOUBLE) END AS avg_price
FROM z
"""
