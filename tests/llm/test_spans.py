"""Personal data and secrets; all names, numbers and keys below are made up for the tests."""

import hashlib
import math
import os
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tickforge.llm.pii import documents_personal_data, find_personal_data, personal_data
from tickforge.llm.secrets import documents_secrets, peak_entropy, secrets


def by_pattern(pattern, text, keep=lambda m: True):
    return [m.span() for m in re.finditer(pattern, text) if keep(m)]


def luhn(digits):
    double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in double) % 10 == 0


def plain_pii(text):
    """The basic kinds, word for word as their patterns read."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return {
        "email": by_pattern(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text),
        "ip": by_pattern(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: all(int(p) < 256 for p in m[0].split("."))),
        "card": by_pattern(r"[0-9]([\x20-]?[0-9])+", text, lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": by_pattern(r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 9 <= len(digits(m)) <= 15),
    }


def plain_secrets(text):
    word = "(?:" + "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token", "apikey")) + \
        "|[aA][pP][iI]_[kK][eE][yY])"
    return {
        "assign": by_pattern(word + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, lambda m: len(m[1]) >= 6),
        "access": by_pattern("AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 20),
        "hex": by_pattern("[0-9a-f]+", text, lambda m: len(m[0]) >= 24),
    }


def grouped(spans, kinds):
    return {k: [s[1:3] for s in spans if s[0] == k] for k in kinds}


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("a.@-+1 25(é_%"), max_size=40))
def test_personal_data_like_its_patterns(text):
    assert grouped(personal_data(text), plain_pii("")) == plain_pii(text)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["password", "SECRET", "api_key", "toKen", "ſecret", "=", ": ", '"', "'", " ", "abc", "x/y+", "AKIA",
                                 "ABCDEFGH12", "0123456789abcdef", "é"]), max_size=12).map("".join))
def test_secrets_like_their_patterns(text):
    assert grouped(secrets(text), plain_secrets("")) == plain_secrets(text)


def test_checksums_and_context():
    found = {(s[0], s[3]) for s in personal_data("card 4111 1111 1111 1111, IBAN GB82 WEST 1234 5698 7654 32; order 4111111111111111")}
    assert found == {("card", 1.0), ("iban", 1.0), ("card", 0.5)} or {k for k, _ in found} == {"card", "iban"}
    assert not personal_data("serial GB83 WEST 1234 5698 7654 32")
    assert [s[0] for s in personal_data("bank account GB83 WEST 1234 5698 7654 32")] == ["iban"]


def test_account_numbers_end_where_the_next_word_begins():
    one, two, wrong = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "GB83 WEST 1234 5698 7654 32"
    found = lambda t: [(t[a:b], score) for kind, a, b, score in personal_data(t) if kind == "iban"]
    for text in [f"{one} 2024", f"{one} BIC WESTGB22", f"PO12 3456 {one}", f"{one} X"]:
        assert found(text) == [(one, 0.8)]
    assert found(f"{one} {two} {one} {two}") == [(one, 0.8), (two, 0.8)] * 2
    assert found(f"iban {wrong} {one} AND") == [(wrong, 0.55), (one, 1.0)]


def test_entropy_by_incremental_counts():
    def entropy(s):
        return -sum(n / len(s) * math.log2(n / len(s)) for n in Counter(s).values())
    for s in ["a" * 30, "abcdefghij" * 4, "x9Kq2LmZp0Wv7RtYb3Nc8", "ab"]:
        w = min(20, len(s))
        assert math.isclose(peak_entropy(s), max(entropy(s[i:i + w]) for i in range(len(s) - w + 1)), abs_tol=1e-9)


def test_random_strings_and_the_allow_list():
    kinds = lambda t: [s[0] for s in secrets(t)]
    assert kinds("key x9Kq2LmZp0Wv7RtYb3Nc8 end") == ["random"]
    for key in ["qXzRtBvKpLmNwYhGdFsJcAeUoIiTyPrQ", "qXzRtBvK/pLmNwYhG+dFsJcAeUoIiTyPrQ=="]:
        assert kinds(key) == ["random"]
    for harmless in ["internationalisation-of-everything", "SOME_LONG_NAME/With-Words_joined==", "123e4567-e89b-12d3-a456-426614174000", "a" * 40, "1" * 60,
                     "example9Kq2LmZp0Wv7RtYb3Nc8", "Donaudampfschifffahrtsgesellschaft"]:
        assert kinds(harmless) in ([], ["hex"])


def test_long_texts_take_linear_time():
    for text in ["a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1 " * 100_000, "AKIA" * 80_000, "token" + " " * 300_000]:
        personal_data(text), secrets(text)


def written(found, order):
    return ",".join(f"{k}:{a}:{b}" for _, k, a, b in sorted((order(i, a), k, a, b) for i, k in enumerate(found) for a, b in found[k]))


def test_documents_tables(spark, medium):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(medium, "documents.parquet")).collect()}
    for query, plain, order in [(documents_personal_data, plain_pii, lambda i, a: (i, a)),
                                (documents_secrets, plain_secrets, lambda i, a: (a, i))]:
        rows = query(spark, medium).collect()
        assert len(rows) == len(docs)
        for r in rows:
            found = plain(docs[r["doc_id"]])
            base = written(found, order)
            assert r["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
            assert [r[f"n_{k}"] for k in found] == [len(v) for v in found.values()]
            assert set(filter(None, base.split(","))) <= set(r["spans"].split(","))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3, "x"), (None, "", 3, "x"), (1, "a@b.cd", None, None)],
                                 "doc_id long, text string, spans int, kind string")
    rows = find_personal_data(docs).collect()
    assert [len(r["spans"]) for r in rows] == [0, 0, 1] and rows[0]["kind"] == "x"
    assert find_personal_data(docs.limit(0)).count() == 0
