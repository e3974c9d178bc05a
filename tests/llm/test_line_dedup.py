import os
from collections import defaultdict

from tickforge.llm.line_dedup import documents_without_shared_lines, drop_shared_lines


def plain(rows, least):
    """Remove lines by exact counts of their sites."""
    sites = defaultdict(set)
    for _, site, text in rows:
        for line in (text or "").split("\n"):
            sites[line.strip()].add(site)
    keep = lambda line: not line.strip() or len(sites[line.strip()]) < least
    return [(-1 if i is None else i, None if text is None else "\n".join(filter(keep, text.split("\n")))) for i, _, text in rows]


def test_lines_near_and_far_from_the_limit(spark):
    rows = [(i, f"s{i % 40}" if i % 40 else None, "\n".join(
        [f"own {i}", *(f"on {n} sites" for n in (5, 9, 10, 11, 40) if i % 40 < n), "", "  on 10 sites " if i % 40 < 10 else "x"]))
        for i in range(120)]
    rows += [(3, "s3", None), (4, "s4", ""), (5, rows[5][1], rows[5][2]), (None, "s1", "on 40 sites"), (6, "s9", "line " * 50_000)]
    docs = spark.createDataFrame([(*r, 1, "at") for r in rows], "doc_id long, source string, text string, key int, at string")
    out = drop_shared_lines(docs)
    assert out.columns == [*docs.columns, "lines_removed"]
    key = lambda r: (r[0], r[1] or "")
    assert sorted([(-1 if r["doc_id"] is None else r["doc_id"], r["text"]) for r in out.collect()], key=key) == sorted(plain(rows, 10), key=key)
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_documents_table(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet")).collect()
    got = sorted((r["doc_id"], r["text"]) for r in documents_without_shared_lines(spark, medium).collect())
    assert got == sorted(plain([(r["doc_id"], r["source"], r["text"]) for r in docs], 10))
