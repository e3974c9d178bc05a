"""Order-by-order (L3) book from order updates: resting orders, queue priority, ladders, totals.

An order's latest tick decides whether it rests, so the book as of a time is
one aggregation per order; queue priority needs the order's own history only,
as bucketed running values per order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def l3_ticks(updates: DataFrame) -> DataFrame:
    """Non-snapshot order updates as ticks: one per update id, bid for buy and ask for sell."""
    u = updates.where(~F.col("is_snapshot")).dropDuplicates(["update_id"])
    side = F.when(F.col("side") == "buy", "bid").when(F.col("side") == "sell", "ask")
    removed = (F.col("status") == "closed") | (F.col("remaining_size") == 0)
    return u.select("market", "order_id", "update_id", "time", side.alias("side"), "price",
                    F.col("remaining_size").alias("qty"), removed.alias("removed"))


def _until(ticks: DataFrame, as_of) -> DataFrame:
    return ticks if as_of is None else ticks.where(F.col("time") <= F.lit(as_of).cast("timestamp"))


def resting_orders(ticks: DataFrame, as_of=None) -> DataFrame:
    """Orders still resting at ``as_of``: the latest tick of each order decides."""
    t = _until(ticks, as_of)
    last = t.groupBy("market", "order_id").agg(
        F.max_by(F.struct("side", "price", "qty", "removed", "time"), F.struct("time", "update_id")).alias("o"))
    return last.where(~F.col("o.removed")).select(
        "market", F.col("o.side").alias("side"), "order_id", F.col("o.price").alias("price"),
        F.col("o.qty").alias("qty"), F.col("o.time").alias("last_time"))


def queue_positions(ticks: DataFrame, as_of=None) -> DataFrame:
    """FIFO rank of each resting order at its price; size increases and price changes go to the back.

    An order's priority is its latest reset tick, so only the previous tick is
    needed per tick: a bucketed exclusive carry-forward (split by day), which
    keeps a much amended order from being one task.  The rank runs over resting orders
    only, a set bounded by the live book rather than by history.
    """
    from tickforge.operators.scan import carry_forward

    t = _until(ticks, as_of)
    key, order = ["market", "order_id"], ["time", "update_id"]
    t = carry_forward(t, key, order, F.struct("qty", "price", "removed"), "_p", F.to_date("time"), inclusive=False)
    reset = (F.col("_p.qty").isNull() | (F.col("qty") > F.col("_p.qty"))
             | (F.col("price") != F.col("_p.price")) | F.coalesce(F.col("_p.removed"), F.lit(False)))
    last = t.groupBy(*key).agg(
        F.max_by(F.struct("side", "price", "qty", "removed"), F.struct("time", "update_id")).alias("o"),
        F.max(F.when(reset, F.struct("time", "update_id"))).alias("_prio"))
    rest = last.where(~F.col("o.removed")).select("market", "order_id", "o.side", "o.price", "o.qty", "_prio")
    wq = Window.partitionBy("market", "side", "price").orderBy(F.col("_prio.time"), F.col("_prio.update_id"))
    return rest.select("market", "side", "price", F.row_number().over(wq).cast("int").alias("queue_pos"),
                       "order_id", "qty")


def depth_ladder(resting: DataFrame, depth: int = 10) -> DataFrame:
    """Quantity, order count and notional per price level, best first, up to ``depth`` levels a side."""
    lv = resting.groupBy("market", "side", "price").agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("price") * F.col("qty")).alias("notional"))
    w = Window.partitionBy("market", "side").orderBy(
        F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price")))
    return (lv.withColumn("level", F.row_number().over(w).cast("int")).where(F.col("level") <= depth)
            .select("market", "side", "level", "price", "qty", "orders", "notional"))


def book_totals(resting: DataFrame) -> DataFrame:
    """Total resting quantity and order count per market and side."""
    return resting.groupBy("market", "side").agg(F.sum("qty").alias("total_qty"),
                                                F.count(F.lit(1)).alias("order_count"))


def tick_tape(ticks: DataFrame, fills: DataFrame) -> DataFrame:
    """Bid, ask and trade ticks in one tape per market; the last tick wins where times tie."""
    book = ticks.select("market", "time", "side", "price", "qty", F.col("update_id").alias("id"))
    trades = (fills.dropDuplicates(["fill_id"])
              .select("market", F.try_to_timestamp(F.col("time")).alias("time"), F.lit("trade").alias("side"),
                      "price", F.col("size").alias("qty"), F.col("fill_id").alias("id")))
    x = book.unionByName(trades).where(F.col("side").isNotNull())
    rank = F.when(F.col("side") == "bid", 0).when(F.col("side") == "ask", 1).otherwise(2)
    g = x.groupBy("market", "time").agg(
        F.max_by(F.struct(F.col("side").alias("kind"), "price", "qty"), F.struct(rank, F.col("id"))).alias("t"))
    return g.select("market", "time", "t.kind", "t.price", "t.qty")


_RESTING_SQL = """ticks AS (
  SELECT DISTINCT ON (update_id) market, order_id, update_id, time,
    CASE WHEN side = 'buy' THEN 'bid' WHEN side = 'sell' THEN 'ask' END AS side, price,
    remaining_size AS qty, status = 'closed' OR remaining_size = 0 AS removed
  FROM order_updates WHERE NOT is_snapshot
), last AS (
  SELECT market, order_id, arg_max(side, (time, update_id)) AS side, arg_max(price, (time, update_id)) AS price,
    arg_max(qty, (time, update_id)) AS qty, arg_max(removed, (time, update_id)) AS removed,
    max(time) AS last_time
  FROM ticks GROUP BY market, order_id
), resting AS (SELECT * FROM last WHERE NOT removed)"""

# Reference SQL (DuckDB) over order_updates: resting orders at the end of the data.
L3_ORDERS_SQL = f"""
WITH {_RESTING_SQL}
SELECT market, side, order_id, price, qty, last_time FROM resting
"""

# Reference SQL (DuckDB) over order_updates: resting totals per side.
BOOK_TOTALS_SQL = f"""
WITH {_RESTING_SQL}
SELECT market, side, sum(qty) AS total_qty, count(*) AS order_count FROM resting GROUP BY market, side
"""

# Reference SQL (DuckDB) over order_updates: ten best levels per side.
DEPTH_LADDER_SQL = f"""
WITH {_RESTING_SQL}, lv AS (
  SELECT market, side, price, sum(qty) AS qty, count(*) AS orders, sum(price * qty) AS notional
  FROM resting GROUP BY market, side, price
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY market, side
                                    ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END) AS INTEGER) AS level
  FROM lv
)
SELECT market, side, level, price, qty, orders, notional FROM r WHERE level <= 10
"""
