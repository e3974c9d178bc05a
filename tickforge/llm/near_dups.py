"""Near duplicates: documents whose sets of five-word shingles are alike.

Two documents are linked when their Jaccard similarity reaches a percentage; the
result names the group that links connect.  The join is exact:

1. Shingles get one global order, rare ones first.  Two similar documents must
   share a shingle among the first few of each, their prefixes.
2. Documents with equal sets are one class and are compared once.
3. In large groups almost all pairs would say the same.  So each document is
   first compared with one well-chosen partner at a time; links found this way
   merge groups.  Only pairs that lie in different groups after that are all
   examined, so no link between groups is lost.
4. A pair needs to meet only at the first shingle that it shares.  Nothing before it
   is common, so the shorter rest bounds what the pair can have in common.
5. A pair's texts are compared only if 1024 parity bits of each set allow it: sets
   differ in at least as many shingles as their parities differ in bits.  The same
   bits, folded to 512, are tested where documents meet, so that pairs which cannot be
   similar are never written.

Words are separated by ASCII white space and A to Z are lower-cased.  A text
with one to four words has its whole sequence as its only shingle.  Null and
empty texts have no shingles and are linked with nothing.  Shingles are compared
by 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.batches import slices, words_of
from tickforge.session import ship_package, small_batches, stage

WIDTH = 5
PERCENT = 80
FREQUENT = 20  # documents from which on a shingle counts as frequent
MOST_FREQUENT = 500_000  # frequent shingles that every task knows; beyond that, the least frequent ones count as rare
PARITY_WORDS = 16  # 64 parity bits each
FOLDED = 8  # of these, folded together, travel with each shingle
PARTNERS = 4  # likely partners a document on average, from which on they are compared in turns
SLICE = 1 << 20  # bytes of text whose shingles a task holds at once
TOP = np.uint64(1) << np.uint64(63)  # shingles from here on are always last in order, and need no counting
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mix(x: np.ndarray, by: np.uint64) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * by
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted by text and hash, and the index of their text."""
    words, row = words_of(pc.ascii_lower(texts))
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    coded = words.dictionary_encode()
    names = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    word = _mix(names.astype(np.uint64), ODD[0])[coded.indices.to_numpy()]
    count = np.bincount(row, minlength=len(texts))
    first = np.cumsum(count) - count
    short = np.flatnonzero((count > 0) & (count < width))
    start = np.concatenate([np.flatnonzero(row[:-width + 1] == row[width - 1:]) if len(row) >= width else first[:0], first[short]])
    size = np.minimum(count[row[start]], width)
    shingle = size.astype(np.uint64)
    for i in range(width):
        more = _mix(shingle ^ word[np.minimum(start + i, len(word) - 1)], ODD[1])
        shingle = np.where(i < size, more, shingle)
    row = row[start].astype(np.int64)
    order = np.lexsort((shingle, row))
    shingle, row = shingle[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])
    return shingle[new], row[new]


def parities(shingle: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """For each text, whether the number of its shingles in each of 1024 hash buckets is odd, as bits of long numbers."""
    bits = np.zeros(rows * PARITY_WORDS, np.uint64)
    word = (shingle >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    np.bitwise_xor.at(bits, row * PARITY_WORDS + word.astype(np.int64), np.uint64(1) << (shingle & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * PARITY_WORDS, pa.int32()), pa.array(bits.view(np.int64)))


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles over all documents, sorted, and how many documents have each.

    Shingles travel in blocks, by their leading bits, with 32 more bits each.
    """
    spark = docs.sparkSession
    bits = max(6, (4 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    rest = np.uint64(31 - bits)

    def count(batches):
        for batch in batches:
            for part in slices(batch, size=SLICE):
                shingle, _ = shingle_sets(part.column("text"))
                key, n = np.unique(shingle[shingle < TOP] >> rest, return_counts=True)
                block = (key >> np.uint64(32)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(block, prepend=-1))
                if len(key):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block[cuts]), *(pa.array([x.tobytes() for x in np.split(v.astype("<u4"), cuts[1:])], pa.binary())
                                                  for v in (key & np.uint64(0xFFFFFFFF), n))], names=["block", "keys", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        key, n = (np.frombuffer(b"".join(rows[c]), "<u4") for c in ("keys", "counts"))
        order = np.argsort(key, kind="stable")
        key, n = key[order], n[order].astype(np.int64)
        first = np.flatnonzero(np.diff(key.astype(np.int64), prepend=-1))
        n = np.add.reduceat(n, first)
        often = n >= FREQUENT
        return pd.DataFrame({"key": (int(rows["block"].iloc[0]) << 32) + key[first][often].astype(np.int64), "n": n[often]})

    found = stage(docs.select("text").mapInArrow(count, "block long, keys binary, counts binary")
                  .groupBy("block").applyInPandas(add, "key long, n long"), "frequent-shingles")
    # The limit that leaves at most MOST_FREQUENT shingles, from the number of shingles of each frequency.
    sizes = found.groupBy(F.floor(F.log2("n") * 8).alias("size")).agg(F.count("*").alias("k"), F.min("n").alias("n")).collect()
    total, least = 0, None
    for r in sorted(sizes, key=lambda r: -r["size"]):
        total += r["k"]
        if total > MOST_FREQUENT:
            break
        least = r["n"]
    known = found.where(F.col("n") >= least).toPandas() if least else pd.DataFrame({"key": [], "n": []})
    known = known.sort_values("key")
    return known["key"].to_numpy(np.uint64), np.minimum(known["n"].to_numpy(np.int64), 1 << 30), rest


def prefixes(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document: ``n`` shingles, two sums that identify the set, and its prefix as ``rare`` and ``common`` shingles.

    ``key`` is a hash of the text.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(frequent_shingles(docs))

    def run(batches):
        keys, times, rest = shared.value
        for batch in batches:
            for part in slices(batch, size=SLICE):
                shingle, row = shingle_sets(part.column("text"))
                n = np.bincount(row, minlength=part.num_rows)
                first = np.cumsum(n) - n
                sums = [np.zeros(part.num_rows, np.uint64) for _ in range(2)]
                full = n > 0
                if len(shingle):
                    for s, odd in zip(sums, ODD[1:]):
                        s[full] = np.add.reduceat(_mix(shingle, odd), first[full])
                bits = parities(shingle, row, part.num_rows)
                often = np.zeros(len(shingle), np.int64)
                if len(keys):
                    key = shingle >> rest
                    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                    often = np.where(keys[at] == key, times[at], 0)
                often[shingle >= TOP] = 1 << 40
                order = np.lexsort((shingle, often, row))
                shingle, often = shingle[order], often[order]
                place = np.arange(len(row)) - first[row]
                overlap = (percent * n + 99) // 100
                taken = place < (n - overlap + 1)[row]
                lists = []
                for kind in (taken & (often == 0), taken & (often > 0)):
                    ends = np.concatenate([[0], np.cumsum(np.bincount(row[kind], minlength=part.num_rows))])
                    lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingle[kind].view(np.int64))))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("key"), pa.array(n), *(pa.array(s.view(np.int64)) for s in sums), bits, *lists],
                    names=["doc_id", "key", "n", "s1", "s2", "bits", "rare", "common"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("key")).mapInArrow(
        run, f"doc_id {kind}, key long, n long, s1 long, s2 long, bits array<long>, rare array<long>, common array<long>")


def connect(links: DataFrame) -> DataFrame:
    """Smallest node that each node of ``links`` (a, b) can reach: ``id, root``.

    Every node hands its smallest neighbour to all others, until nothing changes.
    """
    edges, seen = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        seen = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
        handed = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        edges = stage(handed.unionByName(own).where("a > b").distinct(), "links")


def _parities_differ(a: str, b: str, words: int) -> Column:
    """In how many parity bits two sets differ."""
    return sum(F.bit_count(F.get(f"bits{a}", F.lit(i)).bitwiseXOR(F.get(f"bits{b}", F.lit(i)))) for i in range(words))


def _parity_allows(a: str, b: str, words: int, percent: int) -> Column:
    """Whether two sets' parity bits leave the similarity possible."""
    return (100 + percent) * _parities_differ(a, b, words) <= (100 - percent) * (F.col(f"n{a}") + F.col(f"n{b}"))


def _likely(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose parity bits do not rule out the similarity, and in how many bits they differ."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)
    return pairs.where(_parity_allows("_a", "_b", PARITY_WORDS, percent)).select("a", "b", _parities_differ("_a", "_b", PARITY_WORDS).alias("differ"))


def _alike(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose texts reach the similarity, by their whole sets."""
    def compare(batches):
        for batch in batches:
            for part in slices(batch, "text_a", SLICE):
                sets = [shingle_sets(part.column(c)) for c in ("text_a", "text_b")]
                row = np.concatenate([r for _, r in sets])
                shingle = np.concatenate([s for s, _ in sets])
                order = np.lexsort((shingle, row))
                row, shingle = row[order], shingle[order]
                common = np.bincount(row[1:][(row[1:] == row[:-1]) & (shingle[1:] == shingle[:-1])], minlength=part.num_rows)
                union = np.bincount(row, minlength=part.num_rows) - common
                yield part.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a long, b long")


def _can_reach(a: str, b: str, percent: int) -> Column:
    """Whether two documents can be similar if a shingle is the first that they share, by what follows it in both."""
    return (100 + percent) * (1 + F.least(f"left{a}", f"left{b}")) >= percent * (F.col(f"n{a}") + F.col(f"n{b}"))


def _leading(postings: DataFrame, leads: DataFrame, percent: int) -> DataFrame:
    """For each document the leading document of another group that it shares most shingles with: ``a, b``."""
    lead = leads.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "root", "left")])
    return (postings.join(lead, "shingle").where((F.col("root") != F.col("root_b")) & _can_reach("", "_b", percent))
            .groupBy(F.col("id").alias("a"), F.col("id_b").alias("b")).agg(F.count("*").alias("shared"))
            .groupBy("a").agg(F.max(F.struct("shared", "b")).alias("best")).select("a", "best.b"))


def _remaining(postings: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that can still be similar: ``a, b``, the smaller document first.

    A shingle's largest group meets the others, never itself.
    """
    size = postings.groupBy("shingle", "root").agg(F.count("*").alias("k"))
    main = stage(size.groupBy("shingle").agg(F.max(F.struct("k", "root")).alias("main"))
                 .select("shingle", F.col("main.root").alias("main")), "main-groups")
    folded = [reduce(Column.bitwiseXOR, [F.get("bits", F.lit(i)) for i in range(at, PARITY_WORDS, FOLDED)]) for at in range(FOLDED)]
    marked = stage(postings.join(main, "shingle").withColumn("main", F.col("root") == F.col("main"))
                   .join(texts.select("id", F.array(*folded).alias("bits")), "id"), "marked-postings")
    columns = ("id", "n", "root", "left", "bits")

    def meet(small: DataFrame, large: DataFrame) -> DataFrame:
        # Partners are no smaller, so a first shared shingle stands far ahead in the smaller document.
        small = small.where((100 + percent) * (1 + F.col("left")) >= 2 * percent * F.col("n"))
        small = small.select("shingle", *[F.col(c).alias(f"{c}_a") for c in columns])
        large = large.select("shingle", *[F.col(c).alias(f"{c}_b") for c in columns])
        return small.join(large, "shingle").where(
            (F.col("root_a") != F.col("root_b")) & _can_reach("_a", "_b", percent)
            & ((F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("id_a") < F.col("id_b"))))
            & _parity_allows("_a", "_b", FOLDED, percent))

    met = meet(marked.where("not main"), marked).unionByName(meet(marked.where("main"), marked.where("not main")))
    return met.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def _between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those pairs whose documents lie in different groups."""
    for side in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
    return pairs.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).drop("root_a", "root_b")


def _across(postings: DataFrame, links: DataFrame | None) -> DataFrame:
    """Postings with their document's group, of those shingles that more than one group has."""
    if links is not None:
        postings = postings.join(connect(links), "id", "left").withColumn("root", F.coalesce("root", "id"))
    else:
        postings = postings.withColumn("root", F.col("id"))
    postings = stage(postings, "postings")
    several = stage(postings.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                    .where("low < high").select("shingle"), "open-shingles")
    return stage(postings.join(several, "shingle"), "open-postings")


def near_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group."""
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    sets = stage(prefixes(docs, percent).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    same = ["n", "s1", "s2"]
    classes = stage(sets.where("n > 0").groupBy(*same).agg(
        F.min(F.struct("row", "doc_id", "key", "bits")).alias("one"), F.min("doc_id").alias("least_id"))
        .select(*same, F.col("one.row").alias("id"), "one.doc_id", "one.key", "one.bits", "least_id"), "set-classes")

    members = sets.join(classes.select("id"), F.col("row") == F.col("id"), "left_semi").select(F.col("row").alias("id"), "n", "rare", "common")
    # A rare shingle has few documents, so they can be counted where they meet; frequent ones need no counting.
    rare = (members.select("id", "n", F.posexplode("rare").alias("place", "shingle"))
            .withColumn("k", F.count("*").over(Window.partitionBy("shingle"))).where("k > 1").drop("k"))
    common = (members.select("id", "n", F.size("rare").alias("before"), F.posexplode("common").alias("place", "shingle"))
              .withColumn("place", F.col("place") + F.col("before")).drop("before"))
    left = (F.col("n") - F.col("place") - 1).alias("left")
    open_ = _across(rare.unionByName(common).select("id", "n", "shingle", left), None)

    # Texts of the documents that may have partners; a repeated id is told apart by its text.
    wanted = classes.join(open_.select("id").distinct(), "id", "left_semi").select("id", "n", "bits", F.col("doc_id").alias("_id"), "key")
    texts = stage(docs.select("doc_id", "text").join(
        wanted, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("key"))).select("id", "n", "bits", "text"), "texts")

    links, turn = None, 0
    while True:
        # One partner for each document: of the documents that lead its shingles' lists, the one it shares most with.
        # First lead those with the fewest rarer shingles before: in a group of edited copies, those nearest to the original.
        turn += 1
        rarer = F.col("n") - F.col("left") if turn == 1 else F.lit(0)
        leads = stage(open_.groupBy("shingle").agg(F.min(F.struct(rarer.alias("rarer"),
            F.xxhash64("id", F.lit(turn)), "id", "n", "root", "left")).alias("lead")).select("shingle", "lead.*"), "leads")
        pairs = stage(_leading(open_, leads, percent), "pairs")
        found = stage(_alike(stage(_likely(pairs, texts, percent), "likely-pairs"), texts, percent), "new-links")
        tried, linked = pairs.count(), found.count()
        if linked:
            links = found if links is None else links.unionByName(found)
            open_ = _across(open_.drop("root"), links)
        if linked * 10 <= tried:
            break

    pairs = stage(_likely(stage(_remaining(open_, texts, percent), "pairs"), texts, percent), "likely-pairs")
    while True:
        # Documents with many likely partners: the likeliest first, then only those that are still in other groups.
        size = pairs.agg(F.count("*").alias("pairs"), F.count_distinct("a").alias("documents")).first()
        if size["pairs"] <= PARTNERS * size["documents"]:
            break
        first = stage(pairs.groupBy("a").agg(F.min(F.struct("differ", "b")).alias("best")).select("a", "best.b"), "first-pairs")
        found = stage(_alike(first, texts, percent), "new-links")
        links = found if links is None else links.unionByName(found)
        pairs = stage(_between(pairs.join(first, ["a", "b"], "left_anti"), connect(links)), "likely-pairs")
        if found.count() * 10 <= size["documents"]:
            break
    found = stage(_alike(pairs, texts, percent), "new-links")
    links = found if links is None else links.unionByName(found)

    rooted = stage(classes.join(connect(links), "id", "left").withColumn("root", F.coalesce("root", "id")), "rooted")
    names = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = stage(rooted.join(names, "root").select(*same, "component_id"), "named-classes")
    return sets.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents of which each group keeps one: the one with the smallest id.

    Empty texts and null ids stay.  Where rows share an id, they go only if all
    of them are to go, and equal rows leave one.
    """
    groups = stage(near_groups(docs, percent), "near-groups")
    ids = stage(groups.where("n_shingles > 0").groupBy("doc_id").agg(
        F.min(F.col("component_id") < F.col("doc_id")).alias("gone"), F.count("*").alias("n")), "near-ids")
    left = docs.join(ids.where("gone").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    return left.dropDuplicates(["doc_id", "text"]) if ids.where("not gone and n > 1").head(1) else left


def documents_near_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies in the documents table."""
    return near_groups(spark.read.parquet(f"{root}/documents.parquet"))
