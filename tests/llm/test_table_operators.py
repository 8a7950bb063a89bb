"""Corpus operators across documents, against brute-force versions on small rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from palletwise.llm import decontaminate, passage_dedup, quality_rules, sharding, simhash
from palletwise.llm.components import connected_components

RNG = random.Random(11)
WORDS = ["alpha", "beta", "gamma", "the", "of", "Éclair", "x1", "end."]
PASSAGE = " ".join(RNG.choices(WORDS, k=25))


def _make_docs():
    """Random texts with copies, near copies, a shared passage, NULLs, blanks and repeated ids."""
    texts = [" ".join(RNG.choices(WORDS, k=RNG.randint(1, 60))) for _ in range(40)]
    texts += [texts[3]] * 5 + [texts[7] + " more"] + [f"intro {i} {PASSAGE} outro {i}" for i in range(8)]
    texts += [None, "", "  \n ", "one", "same\nsame\nsame", "a b c " * 40]
    rows = [(i if i != 20 else None, t, "old") for i, t in enumerate(texts)]
    return rows + [rows[0], rows[0], (5, "another text under a used id", "old")]


DOCS = _make_docs()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string, shard string").repartition(3)


def test_repeated_passages(docs):
    last = 1 << 62
    texts = [(last if i is None else i, (t or "").encode()) for i, t, _ in DOCS]
    first = {}
    for i, b in texts:
        for k in range(len(b) - 49):
            first[b[k : k + 50]] = min(i, first.get(b[k : k + 50], last))
    want = []
    for i, b in texts:
        gone = [False] * len(b)
        for k in range(len(b) - 49):
            if first[b[k : k + 50]] < i:
                gone[k : k + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want.append((i, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    got = passage_dedup.remove_repeated_passages(docs).collect()
    assert Counter((last if r[0] is None else r[0], *r[1:4], bytes(r[4])) for r in got) == Counter(want)
    split = passage_dedup.remove_repeated_passages(docs, crowded_at=2).collect()
    assert Counter(map(str, split)) == Counter(map(str, got))
    assert passage_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_texts_around_a_frequent_phrase_are_spread(spark):
    phrase = "terms and conditions apply to every order"
    rows = [(i, f"{RNG.getrandbits(200):x} {phrase} {RNG.getrandbits(200):x}") for i in range(400)]
    blocks = passage_dedup.pack_blocks(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").persist()
    crowded = passage_dedup.crowded_anchors(blocks, 100)
    assert len(crowded)
    texts = Counter()
    for r in passage_dedup._report_anchors(blocks, 1, crowded).collect():
        texts.update(passage_dedup._unpack(r.data, np.uint32, np.uint64, np.int64)[0].tolist())
    assert max(texts.values()) < 100


def test_near_duplicate_groups(docs):
    got = simhash.near_duplicates(docs).collect()
    rows = DOCS
    prints = [simhash.fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter((r[0], least[g]) for r, g in zip(rows, group))
    assert simhash.keep_one(docs).count() == len(set(group))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_pairs_within_two_bits_are_linked(spark):
    base = RNG.getrandbits(63)
    prints = {base ^ (1 << a) ^ (1 << b) for a, b in [(0, 1), (5, 62), (30, 31), (7, 7), (2, 44)]} | {RNG.getrandbits(63) for _ in range(50)}
    edges = simhash.links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    found = {r.node: r.root for r in connected_components(edges).collect()}
    near = [p for p in prints if p != base and (p ^ base).bit_count() <= 2]
    assert len({found[p] for p in near} | {found[base]}) == 1 and len(found) == len(near) + 1


def test_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {**{i: 0 for i in range(31)}, 50: 50, 51: 50}


def test_benchmark_passages(spark, docs):
    items = [("p", PASSAGE), ("q", PASSAGE.upper()), ("short", "One"), ("none", " . "), (None, None), ("far", "never seen words " * 5)]
    found = decontaminate.find_passages(docs.withColumn("items", F.lit(0)), spark.createDataFrame(items, "item_id string, text string")).collect()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for i, t, _ in DOCS:
        w, hit, ids = split(t), set(), set()
        for name, text in items:
            x = split(text)
            for k in range(max(len(x) - 9, 1) if x else 0):
                run = x[k : k + 10]
                for at in range(len(w) - len(run) + 1):
                    if w[at : at + len(run)] == run:
                        hit.update(range(at, at + len(run)))
                        ids.add(name)
        want.append((i, len(w), len(hit), tuple(sorted(ids))))
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == Counter(want)


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "blue x x red green"), (3, "red " + "x " * 40 + "green blue")], "doc_id long, text string")
    phrases = decontaminate.phrases_of(spark.createDataFrame([("a", "red green blue")], "item_id string, text string"))
    index = decontaminate.build_index(docs, phrases.select(F.explode("words").alias("term")))
    assert {r.doc.id for r in decontaminate.proximity_matches(index, phrases, 5).collect()} == {1, 2}


def test_text_statistics_and_cascade(docs):
    stats = docs.select("text", *[c.alias(n) for n, c in quality_rules.text_statistics(F.col("text")).items()])
    for r in stats.collect():
        t = r.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        runs = Counter(zip(w, w[1:], w[2:]))
        inside = {k + d for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for d in range(3)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(inside))
        assert (r.n_lines, r.n_dup_lines) == (len(lines), len(lines) - len(set(lines)))
    rules = quality_rules.standard_rules()
    order = quality_rules.order_rules(stats, rules)
    kept = [quality_rules.cascade(stats, rules, o).where("failed_rule is null").count() for o in (order, order[::-1], [])]
    assert kept[0] == kept[1] < kept[2] == len(DOCS)


def test_shards(docs):
    sharded = sharding.shuffle_into_shards(docs, 7, bucket_bytes=1500)
    assert all("permuted_buckets" in f for f in sharded.inputFiles())
    got = sharded.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, t) for i, t, _ in DOCS)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(docs.limit(0), 7).count() == 0
