import hashlib
import os
from collections import defaultdict

from tickforge.llm.exact_dedup import documents_exact_groups, drop_copies, exact_groups, name_texts

ODD = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "x" * 50), (6, "x" * 50), (7, "x" * 49), (8, "x" * 50 + "y"), (2, "a"),
       (None, "a"), (None, "only"), (9, "𝄞é" * 9), (10, "𝄞é" * 9), (11, "x\n" * 25), (5, "other")]


def groups_of(rows):
    by = defaultdict(list)
    for i, t in rows:
        by[t or ""].append(i)
    return by


def test_matches_plain_grouping(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in ODD], "doc_id long, text string, name string").repartition(3)
    by = groups_of(ODD)
    named = name_texts(docs.drop("name"), block=4).collect()
    assert len({r["name"] for r in named}) == len({r["sha256"] for r in named}) == len(by)
    got = exact_groups(docs).collect()
    assert len(got) == len(ODD) and sum(r["kept"] for r in got) == len(by)
    want = {hashlib.sha256(t.encode()).hexdigest(): (max((i for i in ids if i), default=None), len(ids)) for t, ids in by.items()}
    assert all((r["keep_id"], r["group_size"]) == want[r["text_sha256"]] for r in got)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r["text"] or "", r["doc_id"] or 0) for r in left.collect()) == \
        sorted((t, max((i for i in ids if i), default=0)) for t, ids in by.items())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_groups(docs).count() == 0 and drop_copies(docs).count() == 0


def test_documents_table(spark, medium):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(os.path.join(medium, "documents.parquet")).collect()]
    kept = {r["doc_id"] for r in documents_exact_groups(spark, medium).where("kept").collect()}
    assert kept == {max(ids) for ids in groups_of(rows).values()}
