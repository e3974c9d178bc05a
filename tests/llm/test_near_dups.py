import os
import random
from itertools import combinations

import pyarrow as pa

from tickforge.llm import near_dups
from tickforge.llm.near_dups import connect, documents_near_groups, drop_near_copies, near_groups, shingle_sets


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    """Groups by comparing every pair."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 4 * max(len(sets[i]), len(sets[j])) <= 5 * min(len(sets[i]), len(sets[j])) and \
                100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        least[find(i)] = min(d, least.get(find(i), d))
    return sorted((d, len(sets[i]), least[find(i)]) for i, (d, _) in enumerate(rows))


def made_up(seed, copies=60):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(30)]
    texts = []
    for size in (3, 5, 12, 40, 120):
        original = [word() for _ in range(size)]
        for _ in range(copies // 5):
            copy = list(original)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(rng.randint(5, 60))] + passage) for _ in range(copies)]
    texts += ["", None, "one", "ONE", "É one", "é one", " a\tb\x0bc ", "a b c", "x " * 3000, "x " * 2000]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_shingles_are_distinct_and_complete():
    texts = ["a b c d e f", "a b c d e a b c d e a b c d e", "a b", None, "", "b a", "A b"]
    sets, row = shingle_sets(pa.array(texts))
    assert [int((row == i).sum()) for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert sets[row == 2] == sets[row == 6] != sets[row == 5]


def test_links_like_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up(seed, copies=150)
        docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, root string").repartition(4)
        assert sorted(tuple(r) for r in near_groups(docs).collect()) == plain(rows)


def test_edited_copies_are_not_paired_with_each_other(spark, monkeypatch):
    # Made up for the test: copies of one text with up to five changed words, most of them less alike than 80 %.
    rng = random.Random(3)
    original = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(400):
        copy = list(original)
        for at in rng.sample(range(150), rng.randint(3, 5)):
            copy[at] = f"new{i}-{at}"
        rows.append((i, " ".join(copy)))
    written = []

    def stage(df, name):
        table = near_dups_stage(df, name)
        if name == "pairs":
            written.append(table.count())
        return table
    near_dups_stage = near_dups.stage
    monkeypatch.setattr(near_dups, "stage", stage)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(tuple(r) for r in near_groups(docs).collect()) == plain(rows)
    assert sum(written) < 20 * len(rows)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None), (5, ""), (4, "other words"), (4, "now for something else here")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, need int")
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2, 4, 4, 5]
    assert drop_near_copies(docs.limit(0)).count() == 0 and near_groups(docs.limit(0)).count() == 0


def test_long_chains_connect(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a long, b long")
    assert {(r["id"], r["root"]) for r in connect(links).collect()} == {(i, 0) for i in range(1, 201)} | {(501, 500)}


def test_documents_table(spark, medium):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(os.path.join(medium, "documents.parquet")).collect()]
    assert sorted(tuple(r) for r in documents_near_groups(spark, medium).collect()) == plain(rows)
