import os
import random
import re
from collections import Counter

import numpy as np

from tickforge.llm import quality
from tickforge.llm.quality import documents_quality, judge


def plain_stats(text):
    """Words, code points in them, symbols, lines, repeated lines and words in repeated passages, one by one."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    twice = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(twice))


def plain_distances(x, rng, starts=100):
    """The half with the smallest determinant from many random starts, then distances from all that fits it."""
    least, best = np.diag(np.square(quality.LEAST)), None
    far = lambda c, s: np.einsum("ij,jk,ik->i", x - c, np.linalg.inv(s), x - c)
    for _ in range(starts):
        half = rng.sample(range(len(x)), 6)
        for _ in range(20):
            centre, scatter = x[half].mean(axis=0), np.cov(x[half].T, bias=True) / (quality.SHRUNK if len(half) > 6 else 1) + least
            half = np.argsort(far(centre, scatter))[:(len(x) + 1) // 2]
        if best is None or np.linalg.det(scatter) < best[0]:
            best = np.linalg.det(scatter), far(centre, scatter)
    fits = x[best[1] <= quality.FITS]
    return far(fits.mean(axis=0), np.cov(fits.T, bias=True) + least)


def check_counts(rows, result):
    want = Counter((i, *plain_stats(t)) for i, t in rows)
    assert Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], *([r["n_lines"]] if "n_lines" in r else [plain_stats(dict(rows)[r["doc_id"]])[3]]),
                    r["n_dup_lines"], r["n_repeat_words"]) for r in result) == want
    for r in result:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def made_up(rng, junk=False):
    """Invented text; junk has signs at every word."""
    words = ["".join(rng.choices("aeinrstß", k=rng.randrange(2, 9))) + "#*" * junk for _ in range(rng.randrange(20, 200))]
    return "".join(w + rng.choice([" ", " ", "  ", "\n", "\t", "\x0b"]) for w in words)


def test_like_plain_walk(spark):
    rng = random.Random(4)
    # A third of the large group is junk; the small groups only make up a bulk together.
    rows = [(i, "en", "a", made_up(rng, i % 3 == 0)) for i in range(300)]
    rows += [(1000 + i, "de", f"s{i % 9}", made_up(rng, i % 10 == 0)) for i in range(120)]
    phrase = "one two three four five six seven eight "
    rows += [(2000, "en", "a", phrase * 2 + made_up(rng)), (2001, "en", "a", phrase * 9), (2002, "en", "a", "x\nx\n \n \nx " * 30),
             (2003, None, None, None), (2004, None, "", ""), (2005, "en", None, "word " * 19), (2006, "en", "a", made_up(rng) * 200), rows[1], rows[1]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, source string, text string, part int").repartition(5)
    result = [r.asDict() for r in judge(docs).collect()]
    check_counts([(r[0], r[3]) for r in rows], result)
    assert all(r["kept"] == (r["doc_id"] % 3 != 0) for r in result if r["doc_id"] < 300)
    assert all(r["kept"] == (r["doc_id"] % 10 != 0) for r in result if 1000 <= r["doc_id"] < 2000)

    group = [r for r in result if r["distance"] is not None and not r["base_failed"] and not 1000 <= r["doc_id"] < 2000]
    n, chars, signs, lines, copies, again = (np.array([r[c] for r in group], float) for c in quality.STATS)
    x = np.stack([np.log((chars + 250) / (n + 50)), np.sqrt(signs / chars), copies / (lines + 5), again / n], axis=1)
    want, got = plain_distances(x, rng), np.array([r["distance"] for r in group])
    assert ((want > quality.FAR) == (got > quality.FAR)).all()
    assert np.abs(np.sqrt(got) - np.sqrt(want)).max() < 0.1 * np.sqrt(want).max()


def test_few_rows(spark):
    docs = spark.createDataFrame([(i, "en", "a", "%d word " % i * 20) for i in range(3)] + [(9, None, None, "some#thing else " * 3)],
                                 "doc_id long, lang string, source string, text string")
    assert judge(docs.limit(0)).collect() == []
    assert all(r["distance"] is None and not r["kept"] for r in judge(docs).collect())
    one = spark.createDataFrame([(1, "en", "a", " ".join(map(str, range(30))))], docs.schema)
    assert [r["kept"] for r in judge(one).collect()] == [True]


def test_documents_table(spark, medium):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(os.path.join(medium, "documents.parquet")).collect()]
    result = [r.asDict() for r in documents_quality(spark, medium).collect()]
    check_counts(rows, result)
    good = {r["doc_id"] for r in spark.read.parquet(os.path.join(medium, "labels.parquet")).where("quality = 1").collect()}
    bad = {r["doc_id"] for r in spark.read.parquet(os.path.join(medium, "labels.parquet")).where("quality = 0").collect()}
    assert all(r["kept"] or r["base_failed"] for r in result if r["doc_id"] in good)
    assert sum(r["kept"] for r in result if r["doc_id"] in bad) <= 0.1 * len(bad)
