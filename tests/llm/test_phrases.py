import os
import random
import re
from collections import Counter

from tickforge.llm.phrases import collocations, documents_phrases


def plain(rows, min_count=100, top=2000):
    """Count every phrase of one to five words by itself."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {p: a for p, a in count.items() if len(p) > 2 and a >= min_count}
    inside = {(p[0], *p[i:i + k]) for p, a in found.items() for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)
              if a >= count[(p[0], *p[i:i + k])]}
    out = {}
    for (lang, *words), a in found.items():
        if (lang, *words) not in inside:
            cuts = [(count[(lang, *words[:k])], count[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, i + 1, phrase.decode(), -a, l, r, total[lang], -score)
                  for lang, some in out.items() for i, (score, a, phrase, l, r) in enumerate(sorted(some)[:top]))


def found(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_like_counting_every_phrase(spark):
    rng = random.Random(5)
    # Made up for the test: few words, so that phrases repeat, and one sentence that occurs only as a whole.
    word = lambda: rng.choice(["the", "The", "a", "Über", "über", "of", "x y", "sea", "#", "rare%d" % rng.randrange(999)])
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(word() + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\r\n"])
                                                            for _ in range(rng.randrange(60)))) for _ in range(300)]
    rows += [("en", "all rights are reserved by us")] * 9 + [("en", None), ("en", ""), (None, None), ("fr", "?!"), ("es", "uno"), ("en", "go go go go go go go")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "lang string, text string, n int").repartition(3)
    assert found(collocations(docs, min_count=6)) == plain(rows, 6)
    assert found(collocations(docs, min_count=3, top=20)) == plain(rows, 3, 20)
    assert found(collocations(docs.limit(0))) == []


def test_documents_table(spark, medium):
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(os.path.join(medium, "documents.parquet")).collect()]
    assert found(documents_phrases(spark, medium)) == plain(rows)


def test_large_products(spark):
    """Scores stay exact where products of counts pass 64 bits."""
    a, n, l, r = 2 * 10**12 + 1, 9 * 10**14 + 7, 3 * 10**12, 4 * 10**12 + 3
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long")
    from tickforge.llm.phrases import SCORE
    assert row.selectExpr(SCORE).first()[0] == 1000 * a * n // (l * r)
