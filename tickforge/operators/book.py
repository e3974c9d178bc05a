"""L2 order-book reconstruction from a normalised feed.

The feed (``book_deltas``) has one row per changed price level; ``size`` is the
new absolute size, 0 deletes the level, and a snapshot message replaces the
whole book.  Because a snapshot clears both sides, the rows from one snapshot up
to a later one ("an epoch") can be replayed independently: the replay goes by
(exchange, symbol, epoch), which splits a busy instrument into many tasks.

Point-in-time questions (the book as of a time) need no replay at all: the
book is the last update of every level since the last snapshot, a plain
``groupBy`` with ``max_by``.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.operators.scan import _attach, running_index
from tickforge.session import materialize, ship_package

# Width of the seq buckets that bound a replay.  Feed seqs are arrival-ordered ids;
# any width is correct, this one keeps buckets near an hour.
SEQ_BUCKET = 1 << 40
INSTRUMENT = ["exchange", "symbol"]


def seq_bucket(col: str = "seq", width: int = SEQ_BUCKET):
    return F.expr(f"{col} div {width}")


def with_epochs(deltas: DataFrame, width: int = SEQ_BUCKET) -> DataFrame:
    """Tag each feed row with its epoch: the seq of the snapshot from which its replay starts.

    An epoch begins with the first snapshot of each seq bucket that has one, so the
    rows are tagged by a table of buckets and need no sort.  Rows before an
    instrument's first snapshot get epoch -1 (the book starts empty).
    """
    rows = deltas.withColumn("_bkt", seq_bucket("seq", width))
    earlier = Window.partitionBy(*INSTRUMENT).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(rows.groupBy(*INSTRUMENT, "_bkt").agg(F.min(F.when(F.col("is_snapshot"), F.col("seq"))).alias("_start"))
                         .withColumn("_earlier", F.last("_start", ignorenulls=True).over(earlier)))
    epoch = F.when(F.col("seq") >= F.col("_start"), F.col("_start")).otherwise(F.coalesce("_earlier", F.lit(-1).cast("long")))
    return _attach(rows, starts, [*INSTRUMENT, "_bkt"], "left").withColumn("epoch", epoch).drop("_bkt", "_start", "_earlier")


class _Side:
    """One side of a book: price to size, with prices kept sorted for the best levels."""

    def __init__(self, descending: bool):
        self.sizes: dict[float, float] = {}
        self.prices: list[float] = []
        self.descending = descending

    def set(self, price: float, size: float) -> None:
        if size == 0:
            if self.sizes.pop(price, None) is not None:
                del self.prices[bisect.bisect_left(self.prices, price)]
        else:
            if price not in self.sizes:
                bisect.insort(self.prices, price)
            self.sizes[price] = size

    def clear(self) -> None:
        self.sizes.clear()
        self.prices.clear()

    def best(self):
        if not self.prices:
            return None, None
        p = self.prices[-1] if self.descending else self.prices[0]
        return p, self.sizes[p]

    def top(self, depth: int) -> list[float]:
        return self.prices[:-depth - 1:-1] if self.descending else self.prices[:depth]


def _changes(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Whether each row differs from the one before it in any of ``columns``; nulls are equal."""
    new = np.zeros(rows.num_rows, bool)
    new[0] = True
    for c in columns:
        code = rows.column(c).combine_chunks().dictionary_encode(null_encoding="encode")
        code = (code.chunk(0) if isinstance(code, pa.ChunkedArray) else code).indices.to_numpy()
        new[1:] |= code[1:] != code[:-1]
    return new


def _whole_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows in pieces that end with a message, and where messages start."""
    message, held = [*INSTRUMENT, "epoch", "seq", "kind"], []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*held, batch])
        new = _changes(rows, message)
        cut = int(np.flatnonzero(new)[-1])
        held = rows.slice(cut).to_batches()
        if cut:
            yield rows.slice(0, cut), new[:cut]
    if held:
        rows = pa.Table.from_batches(held)
        yield rows, _changes(rows, message)


def _replay(batches: Iterator[pa.RecordBatch], want: str | None = None, depth: int = 0, totals: bool = False):
    """Replay epochs one after another; ``want`` limits the result to 'book' or 'trade' messages.

    Yields, for a piece of the rows, the first row of each message, whether an epoch
    starts with it, and the book after it as lists: best prices and sizes, then side
    totals, then prices, sizes and level counts of both sides.
    """
    sides = bids, asks = _Side(descending=True), _Side(descending=False)
    last = None
    for rows, new in _whole_messages(batches):
        start = np.flatnonzero(new)
        epoch = _changes(rows, [*INSTRUMENT, "epoch"])
        first, end = ([rows.column(c)[i].as_py() for c in (*INSTRUMENT, "epoch")] for i in (0, rows.num_rows - 1))
        epoch[0], last = first != last, end
        kind, entry, snapshot, price, size = (rows.column(c).to_numpy() for c in ("kind", "entry", "is_snapshot", "price", "size"))
        side = rows.column("side").to_numpy()
        again = np.zeros(len(new), bool)
        again[1:] = ~new[1:] & (entry[1:] == entry[:-1])
        step = np.where(again | (kind == 1), 0, np.where(side == "bid", 1, np.where(side == "ask", 2, 0)))
        step[start] += 4 * (epoch[start] | np.logical_or.reduceat(snapshot.astype(bool), start))
        done = np.append(new[1:], True)
        if want:
            done &= kind == (want == "trade")
        out = [[] for _ in range(4)]
        sums = [[], []]
        levels = [[[], [], []], [[], [], []]]
        bid, bid_size, ask, ask_size = (x.append for x in out)
        for what, p, z, ready in zip(step.tolist(), price.tolist(), size.tolist(), done.tolist()):
            if what >= 4:
                bids.clear()
                asks.clear()
                what -= 4
            if what == 1:
                bids.set(p, z)
            elif what == 2:
                asks.set(p, z)
            if ready:
                p, z = bids.best()
                bid(p)
                bid_size(z)
                p, z = asks.best()
                ask(p)
                ask_size(z)
                if totals:
                    for total, book in zip(sums, sides):
                        total.append(float(sum(book.sizes.values())))
                if depth:
                    for (prices, sizes, counts), book in zip(levels, sides):
                        top = book.top(depth)
                        prices.extend(top)
                        sizes.extend(map(book.sizes.__getitem__, top))
                        counts.append(len(top))
        shown = start[done[np.append(start[1:], len(new)) - 1]]
        yield rows.take(pa.array(shown)), epoch[shown], out, sums, levels


def _doubles(values: list) -> pa.Array:
    return pa.array(values, pa.float64(), from_pandas=True)


_REPLAY_SCHEMA = (
    "exchange string, symbol string, kind string, seq bigint, time timestamp, local_time timestamp, "
    "best_bid double, best_bid_size double, best_ask double, best_ask_size double")
_TOTAL_SCHEMA = ", bid_total double, ask_total double"
_LEVEL_SCHEMA = (", bid_prices array<double>, bid_sizes array<double>, "
                 "ask_prices array<double>, ask_sizes array<double>")


def _feed(deltas: DataFrame, trades: DataFrame | None, width: int) -> DataFrame:
    """Book rows and, as ``kind`` 1, trades of every epoch, in order; an epoch lies in one partition."""
    ship_package(deltas.sparkSession)
    rows = deltas.select(*INSTRUMENT, "seq", "entry", "time", "local_time", "is_snapshot", "side", "price", "size",
                         F.lit(0).alias("kind"))
    if trades is not None:
        rows = rows.unionByName(trades.select(*INSTRUMENT, "seq", "time", F.lit(0).alias("entry"), F.lit(False).alias("is_snapshot"),
                                              F.lit(1).alias("kind")), allowMissingColumns=True)
    epoch = [*INSTRUMENT, "epoch"]
    return with_epochs(rows, width).repartition(*epoch).sortWithinPartitions(*epoch, "seq", "kind", "entry")


def replay_book(deltas: DataFrame, depth: int = 0, width: int = SEQ_BUCKET, trades: DataFrame | None = None,
                want: str | None = None, totals: bool = True) -> DataFrame:
    """Book state after every message of every instrument (``kind`` 'book').

    Repeated (seq, entry) rows count once, NULL-side rows change nothing, a
    snapshot clears both sides, size 0 removes a level (a missing level is left
    alone), and prices compare numerically.  Returns the best levels, side totals
    unless ``totals`` is unset, and with ``depth > 0`` the top ``depth`` levels as arrays.

    With ``trades`` (exchange, symbol, seq, time), each distinct trade seq
    also gets a row (``kind`` 'trade') holding the book it met.  A trade
    shares the epoch of the last book message before it, so it rides in the
    same scan and needs no as-of join.  ``want`` keeps rows of one kind only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, tops, sums, levels in _replay(batches, want, depth, totals):
            kind = np.where(rows.column("kind").to_numpy() == 1, "trade", "book")
            columns = [rows.column("exchange"), rows.column("symbol"), pa.array(kind, pa.string()),
                       *(rows.column(c) for c in ("seq", "time", "local_time")), *map(_doubles, tops)]
            if totals:
                columns += map(_doubles, sums)
            if depth:
                for prices, sizes, counts in levels:
                    ends = pa.array(np.cumsum([0, *counts]), pa.int32())
                    columns += [pa.ListArray.from_arrays(ends, _doubles(x)) for x in (prices, sizes)]
            yield from pa.table(columns, names=names).to_batches()

    schema = _REPLAY_SCHEMA + (_TOTAL_SCHEMA if totals else "") + (_LEVEL_SCHEMA if depth else "")
    names = [c.split()[0] for c in schema.split(", ")]
    return _feed(deltas, trades, width).mapInArrow(run, schema)


def bbo_series(deltas: DataFrame) -> DataFrame:
    """Best bid and offer with sizes after every book message."""
    return replay_book(deltas, totals=False).select("exchange", "symbol", "seq", "time", "best_bid", "best_bid_size",
                                                    "best_ask", "best_ask_size")


def quote_metrics(deltas: DataFrame) -> DataFrame:
    """Research quote metrics: empty sides price at 0, spread floored at 0, guarded mid."""
    b = replay_book(deltas)
    bid = F.coalesce("best_bid", F.lit(0.0))
    ask = F.coalesce("best_ask", F.lit(0.0))
    spread = F.greatest(F.lit(0.0), ask - bid)
    mid = (F.when(spread > 0, bid + spread / 2)
           .when((bid > 0) & (ask > 0), bid))
    return b.select("exchange", "symbol", "seq", bid.alias("bid"), ask.alias("ask"), spread.alias("spread"),
                    mid.alias("mid"), F.col("bid_total"), F.col("ask_total"))


def book_as_of(deltas: DataFrame, as_of=None) -> DataFrame:
    """Every resting level of every instrument as of ``as_of`` (local receipt time).

    The last snapshot per instrument bounds the rows that matter; each level's
    last update since then decides its size.  Pure aggregation: no replay.
    """
    d = deltas
    if as_of is not None:
        d = d.where(F.col("local_time") <= F.lit(as_of).cast("timestamp"))
    # One row per instrument, so broadcasting it is bounded by the instrument count.
    last_snap = d.where("is_snapshot").groupBy(*INSTRUMENT).agg(F.max("seq").alias("snap"))
    live = (d.where(F.col("side").isNotNull())
            .join(F.broadcast(last_snap), INSTRUMENT, "left")
            .where(F.col("snap").isNull() | (F.col("seq") >= F.col("snap"))))
    levels = (live.groupBy(*INSTRUMENT, "side", "price")
              .agg(F.max_by("size", F.struct("seq", "entry")).alias("size"))
              .where(F.col("size") > 0))
    w = Window.partitionBy(*INSTRUMENT, "side").orderBy(
        F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price")))
    return levels.select(*INSTRUMENT, "side", "price", "size",
                         (F.row_number().over(w) - 1).cast("int").alias("level"))


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each message against the previous one in its epoch, and flag trades between them.

    An epoch's first message gets no label yet.  The epoch's last top of book, and
    whether trades trail it, follow as a row without ``seq``.
    """
    names = [*INSTRUMENT, "epoch", "seq", "time", "local_time", "update", "has_trade", "best_bid", "best_bid_size",
             "best_ask", "best_ask_size"]
    key, before, traded, ends = None, None, False, []
    none = (None, None, None, None)

    def summaries(like: pa.Schema) -> pa.RecordBatch:
        columns = [pa.array(x, like.field(c).type) for c, x in zip(names, zip(*(e[:3] for e in ends)))]
        columns += [pa.nulls(len(ends), like.field(c).type) for c in ("seq", "time", "local_time")]
        columns += [pa.array([e[3] for e in ends], pa.string()), pa.array([e[4] for e in ends], pa.bool_())]
        columns += [_doubles([e[5][i] for e in ends]) for i in range(4)]
        ends.clear()
        return pa.RecordBatch.from_arrays(columns, names=names)

    schema = None
    for rows, epoch, tops, _, _ in _replay(batches):
        schema, trade = rows.schema, rows.column("kind").to_numpy() == 1
        labels, flags = [], []
        for i, (begins, is_trade, top) in enumerate(zip(epoch.tolist(), trade.tolist(), zip(*tops))):
            if begins:
                if key is not None:
                    ends.append((*key, before and "last", traded, before or none))
                key, before, traded = [rows.column(c)[i].as_py() for c in (*INSTRUMENT, "epoch")], None, False
            if is_trade:
                traded = True
                continue
            if before is None:
                label = None
            elif top == before:
                label = "depth"
            else:
                spread, old = (None if x[0] is None or x[2] is None else x[2] - x[0] for x in (top, before))
                label = "spread" if spread != old else "bbo"
            labels.append(label)
            flags.append(traded)
            before, traded = top, False
        book = pa.array(~trade)
        shown = rows.filter(book)
        columns = [*(shown.column(c) for c in names[:6]), pa.array(labels, pa.string()), pa.array(flags, pa.bool_()),
                   *(_doubles(x).filter(book) for x in tops)]
        yield from pa.table(columns, names=names).to_batches()
        if ends:
            yield summaries(schema)
    if key is not None:
        ends.append((*key, before and "last", traded, before or none))
        yield summaries(schema)


def classify_book_updates(deltas: DataFrame, trades: DataFrame, width: int = SEQ_BUCKET) -> DataFrame:
    """Label each book message 'spread', 'bbo' or 'depth' and flag trades since the previous one."""
    return classified_book(deltas, trades, width).select(*INSTRUMENT, "seq", "update", "has_trade")


def classified_book(deltas: DataFrame, trades: DataFrame, width: int = SEQ_BUCKET) -> DataFrame:
    """Top of book, update label and trade flag after every book message, with its times.

    Trades ride along in the epoch replay (tagged with the same epochs), so
    labels and trade flags come out of the scan; only each epoch's first
    message is fixed up from the previous epoch's summary row.
    """
    schema = ("exchange string, symbol string, epoch bigint, seq bigint, time timestamp, local_time timestamp, "
              "update string, has_trade boolean, best_bid double, best_bid_size double, best_ask double, "
              "best_ask_size double")
    no_time = trades.select(*INSTRUMENT, "seq", F.lit(None).cast("timestamp").alias("time"))
    out = _feed(deltas, no_time, width).mapInArrow(_label, schema)
    # The scan output feeds three branches; it is checkpointed once so the
    # replay is not repeated per branch.
    out = materialize(out)
    msgs = out.where(F.col("seq").isNotNull())
    # One summary row per epoch (a small table): its last top of book, if it had
    # messages, and whether trades came after that message.
    ends = out.where(F.col("seq").isNull())
    w = Window.partitionBy(*INSTRUMENT).orderBy("epoch")
    last_top = F.struct("best_bid", "best_bid_size", "best_ask", "best_ask_size")
    prev = ends.select(*INSTRUMENT, F.lead("epoch").over(w).alias("epoch"),
                       F.when(F.col("update") == "last", last_top).alias("p"),
                       F.col("has_trade").alias("p_trade"))
    first = msgs.where(F.col("update").isNull()).join(prev, [*INSTRUMENT, "epoch"], "left")
    p_spread = F.col("p.best_ask") - F.col("p.best_bid")
    spread = F.col("best_ask") - F.col("best_bid")
    same_top = (F.col("best_bid").eqNullSafe(F.col("p.best_bid")) & F.col("best_bid_size").eqNullSafe(F.col("p.best_bid_size"))
                & F.col("best_ask").eqNullSafe(F.col("p.best_ask")) & F.col("best_ask_size").eqNullSafe(F.col("p.best_ask_size")))
    label = (F.when(F.col("p").isNull() | ~spread.eqNullSafe(p_spread), "spread")
             .when(~same_top, "bbo").otherwise("depth"))
    cols = ["time", "local_time", "best_bid", "best_bid_size", "best_ask", "best_ask_size"]
    fixed = first.select(*INSTRUMENT, "seq", *cols, label.alias("update"),
                         (F.col("has_trade") | F.coalesce(F.col("p_trade"), F.lit(False))).alias("has_trade"))
    rest = msgs.where(F.col("update").isNotNull()).select(*INSTRUMENT, "seq", *cols, "update", "has_trade")
    return rest.unionByName(fixed)


def quotes_for_trades(trades: DataFrame, deltas: DataFrame, width: int = SEQ_BUCKET) -> DataFrame:
    """Prevailing best bid and ask (the book after the last message with a lower seq) for each trade row."""
    met = replay_book(deltas, width=width, trades=trades.select("exchange", "symbol", "seq", "time"), want="trade", totals=False)
    quote = met.select(*INSTRUMENT, "seq", F.struct("best_bid", "best_ask").alias("quote"))
    return trades.join(quote, [*INSTRUMENT, "seq"], "left")


def sample_grid(bbo: DataFrame, seconds: int = 1) -> DataFrame:
    """Top of book on a fixed UTC grid per instrument, each point holding the last state at or before it.

    Each message owns the grid points from its receipt time up to the next
    message's, so points are generated per message (in hour-sized chunks)
    instead of sorting the whole grid; the next message comes from a
    skew-safe running index and an equi-join.
    """
    us = seconds * 1_000_000
    hour = 3_600_000_000
    m = running_index(bbo.withColumn("_lt", F.unix_micros("local_time")), INSTRUMENT, ["_lt", "seq"],
                      F.expr(f"_lt div {hour}"))
    nxt = m.select(*INSTRUMENT, (F.col("idx") - 1).alias("idx"), F.col("_lt").alias("_next"))
    last = m.groupBy(*INSTRUMENT).agg(F.max("_lt").alias("_t1"))
    x = m.join(nxt, [*INSTRUMENT, "idx"], "left").join(last, INSTRUMENT)
    g0 = F.expr(f"((_lt + {us} - 1) div {us}) * {us}")
    end = F.least(F.coalesce(F.col("_next") - 1, F.col("_t1")), F.col("_t1"))
    g1 = F.floor(end / us).cast("long") * us
    x = x.select(*INSTRUMENT, "best_bid", "best_bid_size", "best_ask", "best_ask_size",
                 g0.alias("_g0"), g1.alias("_g1")).where("_g0 <= _g1")
    chunk = max(1, hour // us) * us
    x = x.select("*", F.explode(F.sequence("_g0", "_g1", F.lit(chunk).cast("long"))).alias("_c0"))
    x = x.select("*", F.explode(F.sequence(F.col("_c0"), F.least(F.col("_g1"), F.col("_c0") + chunk - us),
                                         F.lit(us).cast("long"))).alias("_g"))
    return x.select(*INSTRUMENT, F.timestamp_micros("_g").alias("grid_time"), "best_bid", "best_bid_size",
                    "best_ask", "best_ask_size")


def levels_to_wide(df: DataFrame, depth: int = 20) -> DataFrame:
    """Level arrays to the archive's wide layout (``BidPrice0 .. AskSize19``), missing levels NULL."""
    cols = []
    for side, p, s in (("Bid", "bid_prices", "bid_sizes"), ("Ask", "ask_prices", "ask_sizes")):
        for i in range(depth):
            cols += [F.try_element_at(p, F.lit(i + 1)).alias(f"{side}Price{i}"),
                     F.try_element_at(s, F.lit(i + 1)).alias(f"{side}Size{i}")]
    return df.select("time", "exchange", "symbol", *cols)


def zip_levels(prices: str, sizes: str):
    return F.transform(F.arrays_zip(F.col(prices).alias("price"), F.col(sizes).alias("size")),
                       lambda x: F.struct(x["price"].alias("price"), x["size"].alias("size")))


__all__ = ["replay_book", "bbo_series", "quote_metrics", "book_as_of", "classify_book_updates",
           "quotes_for_trades", "sample_grid", "levels_to_wide", "with_epochs"]


# Reference SQL (DuckDB) over book_deltas: every resting level at the end of the data.
BOOK_AS_OF_SQL = """
WITH snap AS (
  SELECT exchange, symbol, max(seq) AS snap FROM book_deltas WHERE is_snapshot GROUP BY exchange, symbol
), live AS (
  SELECT d.* FROM book_deltas d LEFT JOIN snap s USING (exchange, symbol)
  WHERE d.side IS NOT NULL AND (s.snap IS NULL OR d.seq >= s.snap)
), lv AS (
  SELECT exchange, symbol, side, price, arg_max(size, (seq, entry)) AS size FROM live
  GROUP BY exchange, symbol, side, price
)
SELECT exchange, symbol, side, price, size,
  CAST(row_number() OVER (PARTITION BY exchange, symbol, side
                          ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END) - 1 AS INTEGER) AS level
FROM lv WHERE size > 0
"""
