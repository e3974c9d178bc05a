import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickforge.llm.token_files import documents_token_files, read_documents, write_token_files
from tickforge.llm.tokens import WordTokens, checksum, tokenizer_path

import numpy as np

PATH = tokenizer_path()
PLAIN = Tokenizer.from_file(PATH)
FAST = WordTokens(PATH)


def expected(text):
    return [*PLAIN.encode(text or "", add_special_tokens=False).ids, 1]


def check(texts):
    ids, n = FAST.encode(pa.array(texts, pa.string()))
    ends = np.cumsum(n)
    assert [ids[e - k:e].tolist() for e, k in zip(ends, n)] == [expected(t) for t in texts]


def test_encodes_like_the_tokenizer():
    check(["The cat's hat, (don't!) it's 42.", None, "", "  ", "<|endoftext|> <|ENDOFTEXT|>. x", "Éa».\tÀ la é. e.́",
           "a\x0bb\x0cc d e", "ΣΑΣ. ſ", "a'S, 'll", "x" * 5000, "日本語。ok", "́x", "a_b. __"])
    check([])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from("aAéÉ'sSt.,<|>! \n ́Σ1²_-»ſİ"), max_size=12)), max_size=4))
def test_encodes_any_text_like_the_tokenizer(texts):
    check(texts)


def test_files_round_trip(spark, scratch):
    texts = [(5, "b b"), (2, None), (None, "no id"), (9, "word " * 9000), (2, "again"), (7, ""), (5, "b b")]
    docs = spark.createDataFrame([(i, t, i) for i, t in texts], "doc_id long, text string, start long")
    folder = f"file://{scratch}/tokens"
    rows = read_documents(write_token_files(docs, folder, length=8), folder).collect()
    rows.sort(key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 2, 2, 5, 5, 7, 9]
    assert sorted((r["n_tokens"], r["ids_crc32"]) for r in rows) == \
        sorted((len(e), checksum(np.array(e))) for e in (expected(t) for _, t in texts))
    total = 0
    for r in rows:
        assert r["start"] == total
        total += r["n_tokens"]


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = f"file://{scratch}/tokens"
    assert read_documents(write_token_files(docs, folder), folder).count() == 0


def test_documents_of_a_table(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).orderBy("doc_id").collect()
    rows = {r["doc_id"]: r for r in documents_token_files(spark, small).collect()}
    start = 0
    for d in docs:
        ids = expected(d["text"])
        assert tuple(rows[d["doc_id"]])[1:] == (start, len(ids), checksum(np.array(ids)))
        start += len(ids)
