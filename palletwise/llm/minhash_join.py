"""Near-duplicate documents by an inverted join over MinHash signatures.

A signature has 128 coordinates, and two texts agree on each one with a chance
equal to the similarity of their word shingles. Texts are posted under their
coordinate-value pairs. A pair of texts that agrees on enough coordinates must
meet in the list of one of its rarest values, so a text is posted under those
only, and not at all if no other text has them. In a
list, the coordinates on which two texts agree are counted, unless earlier
matches already connect them. Texts connected this way form candidate groups,
which are small, and inside a group the whole shingle sets decide.

The match threshold is set so that a pair at the similarity bound misses it
with a chance below one in a hundred million.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from palletwise.llm.common import LOWER, UPPER, stored
from palletwise.llm.components import connected_components

COORDINATES = 128
MISS_CHANCE = 1e-8
SHINGLE = 5
SIMILARITY = 85
# Texts of a value's list, and shingles of a candidate group, that are compared in one go.
LIST_ROWS = 4096
GROUP_SHINGLES = 1 << 21
# Rows and shingles in a task.
_TASK_ROWS = 1 << 17
_TASK_SHINGLES = 1 << 23
_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1 << 63, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(1 << 63, size=COORDINATES, dtype=np.uint64)
_PLACES = _RANDOM.integers(1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(similarity: int) -> int:
    """Coordinates on which a pair at `similarity` percent agrees, but for a chance below `MISS_CHANCE`."""
    p, missed, matches = similarity / 100, 0.0, 0
    while (missed := missed + comb(COORDINATES, matches) * p**matches * (1 - p) ** (COORDINATES - matches)) < MISS_CHANCE:
        matches += 1
    return matches


def shingle_sets(texts: list[str | None], shingle: int = SHINGLE) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of lower-cased words; one for a text with fewer words."""
    split = [(t or "").encode().translate(_LOWER).split() for t in texts]
    words = np.array([w for s in split for w in s], object)
    number, distinct = pd.factorize(words) if len(words) else (np.array([], int), [])
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct], np.uint64)[number]
    found, at = [], 0
    for size in map(len, split):
        mine, at = hashes[at : at + size], at + size
        span = min(shingle, size)
        total = np.zeros(size - span + 1 if size else 0, np.uint64)
        for i in range(span):
            total += mine[i : i + len(total)] * _PLACES[i]
        total ^= total >> np.uint64(32)
        found.append(np.unique(total * _PLACES[-1 - span % 32]))
    return found


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each coordinate, the smallest value of the set under that coordinate's hash function."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 1 << 11):
        least = np.minimum(least, (hashes[at : at + (1 << 11), None] * _FACTORS + _OFFSETS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def sign(docs: DataFrame, key: str, text: str, shingle: int = SHINGLE) -> DataFrame:
    """Rows (`key`, n_shingles, digest, signature, marks); `digest` names the shingle set and is NULL without words."""

    @F.pandas_udf("n_shingles long, digest binary, signature array<int>, marks binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 64):
                for hashes in shingle_sets(batch.iloc[at : at + 64].tolist(), shingle):
                    values = signature(hashes) if len(hashes) else None
                    rows.append((0, None, None, None) if values is None else (
                        len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), values.view(np.int32), values.astype(np.uint8).tobytes()
                    ))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature", "marks"])

    return docs.select(F.col(key).alias("key"), run(docs[f"`{text}`"]).alias("s")).select("key", "s.*")


class Forest:
    """Connected groups of numbered items, and the links that joined them."""

    def __init__(self, size: int):
        self.root = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Connect each item of `a` with that of `b`, and remember the links that were new."""
        for x, y in zip(a.tolist(), b.tolist()):
            one, two = self.find(x), self.find(y)
            if one != two:
                self.root[max(one, two)] = min(one, two)
                self.links.append((x, y))
        while (higher := self.root[self.root]).tobytes() != self.root.tobytes():
            self.root = higher


def _alike(a: np.ndarray, b: np.ndarray, similarity: int) -> np.ndarray:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * np.minimum(a, b) >= similarity * np.maximum(a, b)


def _linked(names: np.ndarray, links: list[tuple[int, int]]) -> pd.DataFrame:
    return pd.DataFrame([(names[a], names[b]) for a, b in links], columns=["a", "b"])


def _match_lists(rows: pd.DataFrame, matches: int, similarity: int) -> pd.DataFrame:
    """Links that connect all texts with enough matches in some list of `rows` (place, digest, n_shingles, marks)."""
    rows = rows.sort_values("place", kind="stable")
    _, place = np.unique(rows["place"], return_inverse=True)
    text, names = pd.factorize(rows["digest"])
    sizes, marks = rows["n_shingles"].to_numpy(), np.frombuffer(b"".join(rows["marks"]), np.uint8).reshape(len(rows), -1)
    forest, step = Forest(len(names)), 1
    first = np.arange(len(rows))
    # Compares each row with the one `step` places further on in its list.
    while len(first := first[first + step < len(rows)]) and len(first := first[place[first] == place[first + step]]):
        open_ = first[forest.root[text[first]] != forest.root[text[first + step]]]
        open_ = open_[_alike(sizes[open_], sizes[open_ + step], similarity)]
        for at in range(0, len(open_), 1 << 16):
            part = open_[at : at + (1 << 16)]
            part = part[np.count_nonzero(marks[part] == marks[part + step], axis=1) >= matches]
            if len(part):
                forest.join(text[part], text[part + step])
        step += 1
    return _linked(names, forest.links)


def _compare_sets(rows: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Links that connect all similar texts of one group, by their whole sets."""
    names, sets = rows["digest"].to_numpy(), [np.frombuffer(h, np.uint64) for h in rows["hashes"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    forest, held = Forest(len(sets)), np.zeros(number.max() + 1, bool)
    for i in range(len(sets) - 1):
        others = np.arange(i + 1, len(sets))
        others = others[(forest.root[others] != forest.root[i]) & _alike(sizes[others], sizes[i], similarity)]
        if not len(others):
            continue
        mine = number[starts[i] : starts[i] + sizes[i]]
        held[mine] = True
        ends = np.cumsum(sizes[others])
        at = np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes[others], sizes[others])
        shared = np.add.reduceat(held[number[at]].astype(np.int64), ends - sizes[others])
        held[mine] = False
        others = others[100 * shared >= similarity * (sizes[others] + sizes[i] - shared)]
        forest.join(np.full(len(others), i), others)
    return _linked(names, forest.links)


def _tiled(rows: DataFrame, name: str, pieces) -> DataFrame:
    """`rows` with `place`: a group of column `name` in one piece, or a pair of its `pieces`, so that all its rows meet."""
    own = F.pmod(F.xxhash64("digest"), pieces)
    other = F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))
    return rows.select("*", own.alias("own"), other.alias("other")).withColumn(
        "place", F.xxhash64(name, F.least("own", "other"), F.greatest("own", "other"))
    ).drop("own", "other")


def _dealt(rows: DataFrame, amount, per_task: int):
    """`rows` grouped into tasks of about `per_task`, with all rows of a `place` together."""
    tasks = max(1, -(-(rows.agg(F.sum(amount)).first()[0] or 0) // per_task))
    return rows.withColumn("task", F.pmod("place", F.lit(tasks))).groupBy("task")


def candidate_links(texts: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Links (a, b) that connect all `texts` (digest, n_shingles, signature, marks) agreeing on enough coordinates."""
    matches = max(least_matches(similarity), 1)
    values = texts.select("digest", F.posexplode("signature").alias("i", "v")).select(
        "digest", F.shiftleft(F.col("i").cast("long"), 32).bitwiseOR(F.col("v").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("value")
    )
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Values that no other text has come first, and need no list.
    ranked = values.join(shared, "value").groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("values"))
    posted = F.size("values") - (matches - 1)
    ranked = ranked.where(posted > 0).select("digest", F.slice("values", F.lit(1), posted).alias("values"))
    lists = ranked.join(texts.select("digest", "n_shingles", "marks"), "digest").select("digest", "n_shingles", "marks", F.explode("values").alias("v"))
    lists = lists.select("digest", "n_shingles", "marks", "v.value", F.ceil(F.col("v.n") / LIST_ROWS).alias("pieces"))
    lists = stored(_tiled(lists, "value", F.col("pieces")).drop("value", "pieces"), "signature_lists")

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        return _match_lists(rows, matches, similarity)

    return _dealt(lists, F.lit(1), _TASK_ROWS).applyInPandas(match, "a binary, b binary")


def similar_links(docs: DataFrame, groups: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Links (a, b) that connect all similar texts within each of `groups` (root, digest, n_shingles, key).

    `docs` (key, text) holds the texts, whose shingle sets are built anew.
    """
    sizes = groups.groupBy("root").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("pieces"))
    members = groups.join(sizes, "root").select("root", "pieces", "digest", "key")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.iloc[at : at + 64]
                sets = [s.tobytes() for s in shingle_sets(part["text"].tolist(), shingle)]
                # Another text under the same key is none of the group's.
                same = [xxhash.xxh3_128_digest(s) == d for s, d in zip(sets, part["digest"])]
                yield part.drop(columns="text").assign(hashes=sets)[same]

    members = members.withColumnRenamed("key", "member")
    sets = docs.join(members, docs.key.eqNullSafe(members.member)).select("root", "pieces", "digest", "text").mapInPandas(build, "root binary, pieces long, digest binary, hashes binary")
    tiled = stored(_tiled(sets, "root", F.col("pieces")).drop("root", "pieces"), "candidate_sets")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [_compare_sets(group, similarity) for _, group in rows.groupby("place") if len(group) > 1]
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []})

    return _dealt(tiled, F.octet_length("hashes") / 8, _TASK_SHINGLES).applyInPandas(compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Rows (`key`, n_shingles, component_id): the size of each text's shingle set and its near-duplicate group.

    Texts are linked if their sets' intersection is at least `similarity`
    percent of their union. `component_id` is the smallest key reachable over
    links, the row's own included. NULL, empty and blank texts have no
    shingles and stay alone. Repeated rows stay repeated and share a group.
    Rows with a NULL key are kept, and their group is named NULL only if all
    its keys are NULL.
    """
    if not 0 < similarity < 100:
        raise ValueError("similarity must lie between 0 and 100")
    signed = stored(sign(docs, key, text, shingle), "signatures")
    texts = signed.where("digest is not null").groupBy("digest").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("marks").alias("marks")
    )
    texts = stored(texts, "distinct_texts")
    # Smaller sets are similar only to equal ones.
    least = -(-similarity // (100 - similarity))
    groups = connected_components(candidate_links(texts.where(F.col("n_shingles") >= least), similarity))
    members = groups.join(texts, groups.node == texts.digest).select("root", "digest", "n_shingles", "key")
    found = similar_links(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), members, shingle, similarity)
    roots = connected_components(found)
    rooted = stored(
        texts.join(roots, texts.digest == roots.node, "left").select("digest", "key", F.coalesce("root", "digest").alias("root")), "text_roots"
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("key").alias("component_id")), "root").select("digest", "component_id")
    component = F.when(F.col("digest").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return signed.select("key", "n_shingles", "digest").join(named, "digest", "left").select(F.col("key").alias(key), "n_shingles", component.alias("component_id"))
