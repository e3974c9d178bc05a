import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tickforge.llm.mixing import documents_mix, mix, plan_mix, share_out, take_mix


def test_targets_share_all_words_up_to_the_limit():
    target = share_out({"b": 1000, "a": 10, None: 500, "c": 0}, (5, 2, 1))
    assert target["a"] == 30 and target["c"] == 0
    assert math.isclose(sum(target.values()), 1510)
    assert math.isclose(target["b"] / target[None], 2 / 5)
    assert share_out({}) == {}


def check(rows):
    by = defaultdict(list)
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        by[r["source"]].append(r)
    for source in by.values():
        assert source[0]["source_size"] == sum(r["size"] for r in source)
        assert abs(sum(r["taken"] for r in source) - source[0]["target"]) <= 1


def test_sources_reach_their_targets(spark):
    rows = [(i, f"s{i % 7}" if i % 7 else None, (i * i) % 997 + 1) for i in range(700)] + [(1000, "s1", 20_000), (1001, "z", 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mix(sized, plan_mix(sized)).collect()
    assert len(got) == len(rows)
    check(got)
    assert sorted(map(str, got)) == sorted(map(str, mix(sized.repartition(5), plan_mix(sized.repartition(5))).collect()))


def test_tilt_is_exponential_in_size(spark):
    sized = spark.createDataFrame([(i, s, z) for s in "ab" for i, z in enumerate([10, 20, 40] * 2)],
                                  "doc_id long, source string, size long")
    plan = {r["source"]: r for r in plan_mix(sized).collect()}
    for r in plan.values():
        total = sum(z * min(3, math.exp(r["tilt"] * z / r["scale"])) for z in [10, 20, 40] * 2)
        assert math.isclose(total, r["target"], rel_tol=1e-6)


def test_mix_repeats_rows(spark):
    rows = [(i, "word " * (i % 5) + "end", "a" if i % 3 else "b", 7, 1) for i in range(60)] + [(99, None, "a", 0, 1), (98, "", None, 0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, target int")
    out = take_mix(docs)
    assert out.columns == docs.columns
    sized = docs.select("doc_id", "source", F.size(F.filter(F.split(F.coalesce("text", F.lit("")), " "), lambda w: w != "")).cast("long").alias("size"))
    taken = {r["doc_id"]: r["taken"] for r in mix(sized, plan_mix(sized, whole=True)).collect() if r["taken"]}
    words = Counter()
    for r in out.collect():
        words[r["doc_id"]] += len(r["text"].split())
    assert words == taken
    assert take_mix(docs.limit(0)).count() == 0


def test_texts_stay_whole_and_land_nearest_the_target(spark):
    rows = [(i, "a", f"text  {i}\n" + "word " * (i * 7 % 40)) for i in range(50)] + [(100, "b", "one\tlong  text " * 300), (101, "c", "x " * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    text, size = {r[0]: r[2] for r in rows}, {r[0]: len(r[2].split()) for r in rows}
    words = {s: sum(size[r[0]] for r in rows if r[1] == s) for s in "abc"}
    for weights in [(5, 2, 1), (1, 1, 9)]:
        out = take_mix(docs, weights).collect()
        assert all(r["text"] == text[r["doc_id"]] for r in out)
        target = share_out(words, weights)
        for s in "abc":
            got = sum(size[r["doc_id"]] for r in out if r["source"] == s)
            assert abs(got - target[s]) <= max(size[r[0]] for r in rows if r[1] == s) / 2


def test_documents_table(spark, medium):
    source = spark.read.parquet(os.path.join(medium, "documents.parquet")).select("doc_id", "source")
    check(documents_mix(spark, medium).join(source, "doc_id").collect())
