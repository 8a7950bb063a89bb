"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints within two bits of each other are linked. Every bit position gets
one of the seven non-zero three-bit vectors. Each of seven tables belongs to
one such vector and masks out the bits whose vectors are orthogonal to it. Any
two bit positions have a vector orthogonal to both, so a pair within two bits
agrees on all unmasked bits of some table and collides there for certain.

Links among colliding fingerprints are verified without comparing pairs: two
of them differ in at most two masked bits exactly when flipping at most one
masked bit of each gives the same value. Such a value has at most 28 distinct
fingerprints around it, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from palletwise.llm.common import LOWER, UPPER, stored
from palletwise.llm.components import connected_components

BITS = 64
SEED = 42
_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    body = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()
    span = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(body[a:b], SEED) for a, b in zip(starts, ends[span - 1 :])]
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = np.array(hashes[at : at + (1 << 14)], dtype="<u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(bits: int = BITS) -> list[tuple[int, list[int]]]:
    """For each table: the mask of compared bits, and the single bits that it leaves out."""
    tables = []
    for v in range(1, 8):
        out = [i for i in range(bits) if ((i % 7 + 1) & v).bit_count() % 2 == 0]
        mask = ((1 << bits) - 1) & ~sum(1 << i for i in out)
        tables.append((mask, [1 << i for i in out]))
    return tables


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """`docs` with `fp`, the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def fps(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_signed(fingerprint(t, shingle)) for t in texts], dtype="int64")

    return docs.withColumn("fp", fps(F.col(text)))


def links(fps: DataFrame) -> DataFrame:
    """Edges (a, b) that join all distinct fingerprints of `fps` within two bits, directly or by a third."""
    tables = F.array(
        *[
            F.struct(
                F.lit(i).alias("t"),
                F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("key"),
            )
            for i, (mask, _) in enumerate(covering_masks())
        ]
    )
    keyed = fps.select("fp", F.explode(tables).alias("k")).select("fp", "k.t", "k.key")
    shared = keyed.groupBy("t", "key").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo < hi")
    colliding = keyed.join(shared.select("t", "key"), ["t", "key"]).select("fp", "t")
    flips = F.element_at(
        F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(_signed(b)) for b in out]) for _, out in covering_masks()]),
        F.col("t") + 1,
    )
    around = colliding.select("fp", "t", F.explode(flips).alias("bit")).select(
        "fp", "t", F.col("fp").bitwiseXOR(F.col("bit")).alias("centre")
    )
    least = around.groupBy("t", "centre").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    return least.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a != b").distinct()


def group(marked: DataFrame, key: str) -> DataFrame:
    """Rows (`key`, `fp`, `component_id`) for each row of `marked` (`key`, `fp`), which is read several times.

    `component_id` is the smallest key reachable over links, the row's own
    included. `key` may have any type that has an order.
    """
    classes = stored(marked.groupBy("fp").agg(F.min(key).alias("first_key")), "fingerprint_classes")
    roots = connected_components(links(classes.select("fp")))
    rooted = classes.join(roots, classes.fp == roots.node, "left").select(
        "fp", "first_key", F.coalesce("root", "fp").alias("root")
    )
    rooted = stored(rooted, "fingerprint_roots")
    groups = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    return marked.select(key, "fp").join(rooted.join(groups, "root").select("fp", "component_id"), "fp")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Rows (`key`, `fp`, `component_id`): each document's fingerprint and near-duplicate group.

    Equal texts, and texts without words (fingerprint 0), share a fingerprint
    and so a group. Rows with a NULL key are kept, and a group is named NULL
    only if all its keys are NULL. Repeated rows stay repeated.
    """
    marked = add_fingerprints(docs.select(key, text), text, shingle).select(key, "fp")
    return group(stored(marked, "fingerprints"), key)


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """`docs` with one row of each near-duplicate group: the smallest key, NULL last, the first of repeated rows."""
    row = F.struct(F.col(key).isNull().alias("absent"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("n"))
    whole = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")
    marked = add_fingerprints(docs.select(whole, F.col(text).alias("body"), row.alias("row")), "body", shingle).drop("body")
    marked = stored(marked, "fingerprinted_documents")
    kept = group(marked, "row").where(F.col("row") == F.col("component_id")).select(F.col("row.n").alias("n"))
    return marked.join(kept, F.col("row.n") == kept.n, "left_semi").select("doc.*")
