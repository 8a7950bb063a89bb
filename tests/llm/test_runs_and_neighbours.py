"""Periodic runs, hard negatives and the signature join, against brute-force versions on small made-up rows."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from palletwise.llm import hard_negatives, minhash_join, periodic_runs

RNG = random.Random(5)


def _runs(words):
    """Every run of `words`, found by trying all periods."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for j in range(len(words) - q + 1):
            same = j < len(words) - q and words[j] == words[j + q]
            if same and start is None:
                start = j
            elif not same and start is not None:
                if j - start + q >= max(6, 4 * q):
                    found.setdefault((start, j - start + q), q)
                start = None
    return sorted((a, n, q) for (a, n), q in found.items())


def test_periodic_runs(spark):
    texts = [None, "", " \n ", "a a a a a", "a a a a a a", "x " + "p q\n" * 4 + "y"]
    for _ in range(60):
        words = [RNG.choice("abcdefghijkl") for _ in range(RNG.randint(0, 250))]
        for _ in range(RNG.randint(0, 2)):
            at, period = RNG.randint(0, len(words)), RNG.randint(1, 40)
            words[at:at] = (words[:period] * RNG.randint(2, 7))[: RNG.randint(1, 200)]
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts + texts[-1:])], "id long, text string, runs string")
    got = periodic_runs.add_runs(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        words = (r.text or "").split()
        want = _runs(words)
        assert [tuple(x) for x in r.runs] == want
        gone = {i for a, n, q in want for i in range(a + q, a + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert sum(len(r.runs) for r in got) > 20 and periodic_runs.add_runs(docs.limit(0)).count() == 0


def test_hard_negatives(spark):
    rows = [(i, RNG.randint(0, 3), [RNG.randint(-9, 9) + 6 * (i % 3) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, i % 2, [5] * 6) for i in range(150)]  # many equal vectors
    odd = [(900, None, [1] * 6), (901, 1, None), (None, 1, [1] * 6), (902, 1, [])]
    items = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>").withColumn("rank", F.lit("old"))
    got = Counter(map(tuple, hard_negatives.mine(items, F.col("id") % 10 == 0, sample_rows=200).collect()))
    every, want = rows + [(902, 1, [0] * 6)], Counter()
    vectors = np.array([v for _, _, v in every])
    for i, label, v in every:
        if i % 10 == 0:
            scored = sorted((-int(s), j, other) for s, (j, other, _) in zip(vectors @ np.array(v), every))
            for p, j in [(-s, j) for s, j, other in scored if other == label and j != i][:5]:
                fit = [(-s, k) for s, k, other in scored if other != label and 50 * p <= -100 * s <= 95 * p][:3]
                want.update((i, j, rank, k, p, s) for rank, (s, k) in enumerate(fit, 1))
    assert got == want and len(want) > 300
    assert hard_negatives.mine(items.limit(0), F.lit(True)).count() == 0


def test_unusable_vectors_drop_out(spark):
    rows = [(1, 0, [0.5, -0.001]), (2, None, [0.5]), (3, 1, None), (4, 1, [None, 0.5]), (5, 1, [float("nan")]), (6, 1, [float("inf")])]
    got = hard_negatives.integer_vectors(spark.createDataFrame(rows, "id long, label int, embedding array<float>")).collect()
    assert [(r.id, r.embedding) for r in got] == [(1, [128, -1])]


def _near_groups(rows, shingle=5, percent=85):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        n = min(shingle, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [(k, len(s), min(r[0] for r, h in zip(rows, group) if h == g)) for (k, _), s, g in zip(rows, sets, group)]


def test_signature_join_finds_all_near_duplicates(spark, monkeypatch):
    # Small pieces, so that lists and groups are split as large ones would be.
    monkeypatch.setattr(minhash_join, "LIST_ROWS", 8)
    monkeypatch.setattr(minhash_join, "GROUP_SHINGLES", 900)
    base = [f"w{RNG.randint(0, 999)}" for _ in range(90)]
    texts = [None, "", " ", "One two", "one TWO", "a b c d e f", "a b c d e f g"]
    for _ in range(45):  # near copies, some of them only close to others
        words = list(base)
        for _ in range(RNG.randint(0, 4)):
            words[RNG.randrange(len(words))] = f"n{RNG.randint(0, 9999)}"
        texts.append(" ".join(words))
    texts += [" ".join(base).upper()] * 5 + [" ".join(RNG.choices(base, k=40)) for _ in range(20)]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit(0))
    got = minhash_join.near_duplicates(docs).collect()
    assert sorted(map(tuple, got)) == sorted(_near_groups(rows))
    assert minhash_join.near_duplicates(docs.limit(0)).count() == 0
