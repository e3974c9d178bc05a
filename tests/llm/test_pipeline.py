import os

import pyarrow as pa

import corpus_pipeline
from tickforge.llm.language_id import held_out
from tickforge.session import stage


def test_every_stage_takes_effect(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    counts, columns = [docs.count()], docs.columns
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply(spark, docs, medium), name)
        assert docs.columns == columns
        counts.append(docs.count())
        if name == "near_dedup":
            assert docs.select("doc_id").distinct().count() == docs.count()
    assert counts[0] >= counts[1] > counts[2] > counts[3] > 0 != counts[4]


def test_whole_run(spark, small):
    rows = corpus_pipeline.run(spark, small).collect()
    assert rows and all(r["offset"] + r["length"] <= 4096 for r in rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, apply in corpus_pipeline.STAGES:
        docs = apply(spark, docs, "")
        assert docs.count() == 0


def test_documents_stay_where_no_language_can_be_learned(spark):
    ids = spark.range(100).withColumnRenamed("id", "doc_id")
    kept_out = [r["doc_id"] for r in ids.where(held_out()).collect()][:2]
    texts = ["some text", "un texte", None, "12 34 !?", ""]
    for labels in ([None] * 5, ["en", None, "en", None, None]):
        rows = list(zip([*kept_out, 201, 202, 203], texts, labels, "aabbb"))
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        got = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
        assert sorted(map(tuple, got)) == sorted(rows[:2])


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 80, 1, 1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 40000) AS text")
    corpus_pipeline.keep_one_of_alike(spark, docs.limit(0), "")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})
    assert max(r["size"] for r in docs.mapInArrow(sizes, "size long").collect()) < 6 << 20
