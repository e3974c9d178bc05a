import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tickforge.llm.packing import cut_pieces, documents_packed, pack, plan_packing
from tickforge.llm.tokens import checksum, tokenizer_path
from tickforge.session import stage


def check_plan(counts, capacity):
    plan = plan_packing(counts, capacity)
    used = defaultdict(int)
    for pattern, times in plan:
        assert times > 0 and sum(n * k for n, k in pattern.items()) <= capacity
        for n, k in pattern.items():
            used[n] += k * times
    assert used == {n: k for n, k in counts.items() if k}
    return sum(times for _, times in plan)


def test_plan_uses_every_piece_once():
    rng = random.Random(1)
    for _ in range(50):
        counts = {rng.randint(1, 50): rng.randint(1, 40) for _ in range(rng.randint(1, 20))}
        check_plan(counts, 50)
    assert check_plan({}, 50) == 0


def test_exact_complements_fill_sequences():
    assert check_plan({30: 2, 20: 1, 12: 1, 8: 1}, 50) == 2
    assert check_plan({26: 10, 10: 10, 9: 10, 5: 10}, 50) == 10
    rng = random.Random(2)
    counts = defaultdict(int)
    for _ in range(20_000):
        counts[min(4096, int(rng.lognormvariate(6, 1)) + 1)] += 1
    assert check_plan(counts, 4096) <= -(-sum(n * k for n, k in counts.items()) // 4096) + 1


def check_packed(rows, capacity):
    by = defaultdict(list)
    for r in rows:
        by[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by)


def test_odd_rows(spark):
    texts = ["a b c " * 30, None, "", "a", "a", "word " * 41, "x" * 500]
    docs = spark.createDataFrame([(i // 2, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = stage(cut_pieces(docs, capacity=16), "pieces")
    rows = pack(pieces, 16).collect()
    plain = Tokenizer.from_file(tokenizer_path())
    want = []
    for i, t in enumerate(texts):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1])
        want += [(i // 2, k // 16, k, len(ids[k:k + 16]), checksum(ids[k:k + 16])) for k in range(0, len(ids), 16)]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    assert check_packed(rows, 16) == -(-sum(w[3] for w in want) // 16)
    assert pack(pieces.limit(0), 16).count() == 0


def test_documents_table(spark, medium):
    rows = documents_packed(spark, medium).collect()
    assert check_packed(rows, 4096) <= -(-sum(r["length"] for r in rows) // 4096) + 2
