"""Removal of passages that already occur in an earlier document, by equal windows of bytes.

A byte goes when a string of `LENGTH` bytes that covers it also starts in a
document with a smaller id. Deciding this for every position at once would send
each text many times over the network, so the work narrows in steps:

1. Documents are packed into blocks of a few megabytes, which are written once.
2. Every window of `LENGTH` bytes has an anchor, its smallest `GRAM`-byte string
   by hash. Equal windows have equal anchors, and neighbouring windows mostly
   share one. Each block reports the distinct texts around its anchors as
   hashes. A text that an earlier document holds whole is settled by that; texts
   that share an anchor and differ need comparing. An anchor inside a frequent
   phrase can have very many texts, so those are reported window by window,
   which spreads them over all buckets and settles them at once.
3. The windows of those texts are sorted by their bytes and then by document. A
   window has an earlier match if the first of its equals is in an earlier
   document.
4. The blocks take the matches back and cut the covered bytes.

Each step sends a distinct anchor or text once per block, so a passage found in
a large part of all documents adds one small entry per block and not one per
document. Blocks and buckets of anchors have a fixed size; their number grows
with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from palletwise.llm.common import stored, stored_by

LENGTH = 50
GRAM = 16
BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20
# Anchors with about this many different texts or more are handled window by window.
CROWDED = 4096
# Crowded anchors are looked for in about this many blocks. A missed one costs time, not correctness.
SAMPLE_BLOCKS = 32
LAST = np.iinfo(np.int64).max
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.int64).astype(np.uint64)
_CHUNK = 1 << 19
_LOW = np.uint64((1 << 20) - 1)
PACKED = "bucket int, block long, data binary"


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value; `_unpack` restores them."""
    head = np.array([len(a) for a in arrays], np.int64).tobytes()
    return zstandard.compress(head + b"".join(a.tobytes() for a in arrays), 1)


def _unpack(data: bytes, *types: type) -> list[np.ndarray]:
    raw = zstandard.decompress(data)
    sizes = np.frombuffer(raw, np.int64, len(types))
    out, at = [], 8 * len(types)
    for n, kind in zip(sizes.tolist(), types):
        out.append(np.frombuffer(raw, kind, n, at))
        at += n * np.dtype(kind).itemsize
    return out


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def anchors(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor: first start, last start, anchor hash and text hash.

    `text` holds documents one after another, each up to its position in
    `ends`. Windows lie within one document. The text hash covers the bytes from
    the first window's start to the last window's end.
    """
    found = []
    for at in range(0, max(len(text) - LENGTH + 1, 0), _CHUNK):
        found.append(_chunk_anchors(text[at : at + _CHUNK + LENGTH - 1], at, ends))
    if not found:
        return np.array([], np.int64), np.array([], np.int64), np.array([], np.uint64), np.array([], np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _chunk_anchors(text: np.ndarray, at: int, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    h1 = _VALUES[text]
    grow = lambda h, n, g, m: h[: len(g) - n] * _power(m) + g[n : n + len(h)]
    h2 = grow(h1, 1, h1, 1)
    h4 = grow(h2, 2, h2, 2)
    h8 = grow(h4, 4, h4, 4)
    h16 = grow(h8, 8, h8, 8)
    mixed = (h16 ^ (h16 >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    least = (mixed & ~_LOW) | np.arange(len(mixed), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, LENGTH - GRAM + 1 - 32):
        least = np.minimum(least[:-step], least[step:])
    spot = (least & _LOW).astype(np.int64)
    starts = np.arange(len(spot))
    # Windows that run over a document's end belong to none.
    inside = np.ones(len(spot) + 1, np.int8)
    inside[-1] = 0
    near = ends[(ends > at) & (ends < at + len(text))] - at
    for back in range(1, LENGTH):
        cut = near - back
        inside[cut[(cut >= 0) & (cut < len(spot))]] = 0
    first = np.flatnonzero((inside[:-1] == 1) & np.append(True, (spot[1:] != spot[:-1]) | (inside[:-2] == 0)))
    last = np.flatnonzero((inside[:-1] == 1) & (np.append(spot[1:] != spot[:-1], True) | (inside[1:] == 0)))
    h32 = lambda i: h16[i] * _power(16) + h16[i + 16]
    window = lambda i: (h32(i) * _power(16) + h16[i + 32]) * _power(2) + h2[i + 48]
    content = (window(first) * np.uint64(0xFF51AFD7ED558CCD)) ^ (window(last) * np.uint64(0xC4CEB9FE1A85EC53))
    content += (last - first).astype(np.uint64) * np.uint64(_BASE)
    return starts[first] + at, starts[last] + at, h16[spot[first]], content


def pack_blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Documents in blocks: `block`, `n` bytes, and the packed keys, lengths and texts in `data`."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, texts, size = [], [], 0
            ids = batch["key"].astype("Int64").to_numpy("int64", na_value=LAST)
            for i, (k, t) in enumerate(zip(ids, batch["body"])):
                keys.append(k)
                texts.append((t or "").encode("utf-8", "surrogatepass"))
                size += len(texts[-1])
                if size >= BLOCK_BYTES or i == len(ids) - 1:
                    lengths = np.array([len(x) for x in texts], np.int64)
                    data = _pack(np.array(keys, np.int64), lengths, np.frombuffer(b"".join(texts), np.uint8))
                    yield pd.DataFrame({"block": [number], "n": [size], "data": [data]})
                    number += 1
                    keys, texts, size = [], [], 0

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("body"))
    return rows.mapInPandas(run, "block long, n long, data binary")


def _open(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, ends and bytes of a block's documents."""
    keys, lengths, text = _unpack(data, np.int64, np.int64, np.uint8)
    return keys, np.cumsum(lengths), text


def _distinct(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct hashes with the smallest and largest document key, and a position of each."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.array([], int)
    if not len(starts):
        return hashes, keys, keys, starts
    return ranked[starts], np.minimum.reduceat(keys[order], starts), np.maximum.reduceat(keys[order], starts), order[starts]


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)


def _by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    bucket = _bucket_of(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if len(order) else []
    for part in np.split(order, edges[1:]) if len(order) else []:
        yield int(bucket[part[0]]), part


def crowded_anchors(blocks: DataFrame, limit: int) -> np.ndarray:
    """Sorted hashes of the anchors with about `limit` different texts or more, estimated from some of the blocks."""
    step = max(1, blocks.count() // SAMPLE_BLOCKS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["data"]:
                _, ends, text = _open(data)
                _, _, anchor, content = anchors(text, ends)
                found, n = np.unique(anchor[np.unique(content, return_index=True)[1]], return_counts=True)
                yield pd.DataFrame({"anchor": found.view(np.int64), "n": n})

    some = blocks.where(F.pmod(F.xxhash64("block"), F.lit(step)) == 0).select("data")
    counts = some.mapInPandas(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") * step >= limit).select("anchor").collect()
    return np.sort(np.array([r.anchor for r in found], np.int64).view(np.uint64))


def _windows(text: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every window of some runs."""
    counts = last - first + 1
    starts = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for k in range(LENGTH):
        hashes = hashes * np.uint64(_BASE) + _VALUES[text[starts + k]]
    return starts, (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


def _report_anchors(blocks: DataFrame, buckets: int, crowded: np.ndarray) -> DataFrame:
    """Each block's distinct texts around anchors, as hashes with their first document, by bucket of anchors.

    Windows around `crowded` anchors are reported as texts with anchors of their own.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, data in zip(batch["block"], batch["data"]):
                keys, ends, text = _open(data)
                first, last, anchor, content = anchors(text, ends)
                many = _among(anchor, crowded)
                starts, hashes = _windows(text, first[many], last[many])
                first, anchor, content = (np.append(a[~many], b) for a, b in ((first, starts), (anchor, hashes), (content, hashes)))
                contents, lo, _, at = _distinct(content, keys[np.searchsorted(ends, first, side="right")])
                order = np.argsort(anchor[at])
                anchor, contents, lo = anchor[at][order], contents[order], lo[order]
                short = anchor.astype(np.uint32)
                rows = [(b, block, _pack(short[i], contents[i], lo[i])) for b, i in _by_bucket(anchor, buckets)]
                yield pd.DataFrame(rows, columns=["bucket", "block", "data"])

    return blocks.select("block", "data").mapInPandas(run, PACKED)


def _judge_anchors(group: pd.DataFrame) -> pd.DataFrame:
    """For each block, the texts that an earlier document holds whole, and those to compare in full.

    Texts need comparing if they share an anchor and differ. Only the low half
    of an anchor's hash is at hand; a chance match costs a comparison.
    """
    parts = [_unpack(d, np.uint32, np.uint64, np.int64) for d in group["data"]]
    anchor, content, lo = (np.concatenate([p[i] for p in parts]) for i in range(3))
    contents, firsts, _, at = _distinct(content, lo)
    number = np.searchsorted(contents, content)
    _, kind, count = np.unique(anchor[at], return_inverse=True, return_counts=True)
    whole = firsts[number] < lo
    compare = (count[kind] > 1)[number] & ~whole
    rows, done = [], 0
    for bucket, block, p in zip(group["bucket"], group["block"], parts):
        mine = slice(done, done + len(p[0]))
        done += len(p[0])
        if whole[mine].any() or compare[mine].any():
            rows.append((bucket, block, _pack(content[mine][whole[mine]], content[mine][compare[mine]])))
    return pd.DataFrame(rows, columns=["bucket", "block", "data"])


def _judged(judged: list[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a block's texts found whole in earlier documents, and of those to compare."""
    parts = [_unpack(j, np.uint64, np.uint64) for j in ([] if judged is None else judged)]
    none = np.array([], np.uint64)
    return np.sort(np.concatenate([none, *(p[0] for p in parts)])), np.sort(np.concatenate([none, *(p[1] for p in parts)]))


def _among(values: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array `ranked`."""
    if not len(ranked):
        return np.zeros(len(values), bool)
    return ranked[np.minimum(np.searchsorted(ranked, values), len(ranked) - 1)] == values


def _pieces(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of `text` that begin at `starts`, one after another."""
    ends = np.cumsum(sizes)
    return text[np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)]


def _runs_in(text: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """The runs of `anchors` whose text hash is among the sorted `wanted`."""
    runs = anchors(text, ends)
    hit = _among(runs[3], wanted)
    return [r[hit] for r in runs]


def _report_texts(joined: DataFrame, buckets: int) -> DataFrame:
    """Each block's distinct texts to compare, with their first document, by bucket of anchors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, data, judged in zip(batch["block"], batch["data"], batch["judged"]):
                keys, ends, text = _open(data)
                first, last, anchor, content = _runs_in(text, ends, _judged(judged)[1])
                contents, lo, _, at = _distinct(content, keys[np.searchsorted(ends, first, side="right")])
                sizes = last[at] - first[at] + LENGTH
                rows = [
                    (b, block, _pack(contents[i], lo[i], sizes[i], _pieces(text, first[at[i]], sizes[i])))
                    for b, i in _by_bucket(anchor[at], buckets)
                ]
                yield pd.DataFrame(rows, columns=["bucket", "block", "data"])

    return joined.mapInPandas(run, PACKED)


def earlier_matches(text: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each suffix start: whether its first `LENGTH` bytes also start a suffix of a smaller owner.

    Suffixes are sorted by their first `LENGTH` bytes and then by owner. Among
    suffixes that share those bytes the previous smaller owner, if there is
    one, is at the head of the run, and no other smaller neighbour in suffix
    order shares as much; so the longest previous factor reaches `LENGTH`
    exactly where the head's owner is smaller.
    """
    if not len(starts):
        return np.array([], bool)
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    columns = [words[starts + k].copy().view(">u8").ravel().astype(np.uint64) for k in (0, 8, 16, 24, 32, 40, LENGTH - 8)]
    order = np.lexsort([owner, *columns[::-1]])
    new = np.zeros(len(order), bool)
    new[0] = True
    for c in columns:
        new[1:] |= c[order][1:] != c[order][:-1]
    heads = np.flatnonzero(new)
    head = np.repeat(owner[order][heads], np.diff(np.append(heads, len(order))))
    out = np.zeros(len(order), bool)
    out[order] = head < owner[order]
    return out


def _match_texts(group: pd.DataFrame) -> pd.DataFrame:
    """For each block, a flag for each window of the compared texts: whether an earlier document holds it."""
    parts = [_unpack(d, np.uint64, np.int64, np.int64, np.uint8) for d in group["data"]]
    content, lo, sizes, text = (np.concatenate([p[i] for p in parts]) for i in range(4))
    counts = sizes - LENGTH + 1
    ends = np.cumsum(counts)
    starts = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - ends + counts, counts)
    matched = earlier_matches(text, starts, np.repeat(lo, counts))
    hits = np.add.reduceat(matched, ends - counts, dtype=np.int64) > 0
    rows, done = [], 0
    for bucket, block, p in zip(group["bucket"], group["block"], parts):
        mine = slice(done, done + len(p[0]))
        done += len(p[0])
        if (hit := hits[mine]).any():
            flags = matched[ends[mine][0] - counts[mine][0] : ends[mine][-1]]
            rows.append((bucket, block, _pack(content[mine][hit], counts[mine][hit], flags[np.repeat(hit, counts[mine])])))
    return pd.DataFrame(rows, columns=["bucket", "block", "data"])


def _cut(data: bytes, judged: list[bytes] | None, matches: list[bytes] | None, crowded: np.ndarray) -> Iterator[tuple]:
    """(key, bytes, removed, spans, kept text) of each document of a block."""
    keys, ends, text = _open(data)
    first, last, anchor, content = anchors(text, ends)
    many = _among(anchor, crowded)
    starts, hashes = _windows(text, first[many], last[many])
    first, last, content = (np.append(a[~many], b) for a, b in ((first, starts), (last, starts), (content, hashes)))
    owner = keys[np.searchsorted(ends, first, side="right")]
    change = np.zeros(len(text) + 1, np.int32)

    def cover(starts: np.ndarray, stops: np.ndarray) -> None:
        np.add.at(change, starts, 1)
        np.add.at(change, stops, -1)

    if len(first):
        contents, lo, _, _ = _distinct(content, owner)
        later = (owner > lo[np.searchsorted(contents, content)]) | _among(content, _judged(judged)[0])
        cover(first[later], last[later] + LENGTH)
        if matches is not None and len(matches):
            found = [_unpack(m, np.uint64, np.int64, np.bool_) for m in matches]
            known, counts, flags = (np.concatenate([f[i] for f in found]) for i in range(3))
            order = np.argsort(known)
            part = np.flatnonzero(_among(content, known[order]) & ~later)
            at = order[np.searchsorted(known[order], content[part])]
            n = counts[at]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            hit = flags[np.repeat((np.cumsum(counts) - counts)[at], n) + step]
            starts = (np.repeat(first[part], n) + step)[hit]
            cover(starts, starts + LENGTH)
    gone = np.cumsum(change[:-1]) > 0
    begin = 0
    for key, end in zip(keys.tolist(), ends.tolist()):
        cut = gone[begin:end]
        spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
        yield None if key == LAST else key, end - begin, int(cut.sum()), spans, text[begin:end][~cut].tobytes()
        begin = end


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", crowded_at: int = CROWDED) -> DataFrame:
    """Each row of `docs` as `key`, `n_bytes`, `n_removed`, `n_spans` and `kept`, its remaining UTF-8 bytes.

    `key` is a whole number that orders the documents. Rows with a NULL key come
    after all others and, like repeated keys, never count as earlier than each
    other. NULL and empty texts have no bytes. Strings are compared as they
    stand in the input, not in what is left of it. Anchors with about
    `crowded_at` texts or more are split by window; the result is the same.
    """
    blocks = stored_by(pack_blocks(docs, key, text), "block", "text_blocks")
    total = blocks.agg(F.sum("n")).first()[0] or 0
    buckets = max(1, -(-int(total) // BUCKET_BYTES))
    crowded = crowded_anchors(blocks, crowded_at)
    judged = _report_anchors(blocks, buckets, crowded).groupBy("bucket").applyInPandas(_judge_anchors, PACKED)
    judged = stored(judged.groupBy("block").agg(F.collect_list("data").alias("judged")), "judged_anchors")
    texts = _report_texts(blocks.select("block", "data").join(judged, "block"), buckets)
    matches = texts.groupBy("bucket").applyInPandas(_match_texts, PACKED)
    matches = matches.groupBy("block").agg(F.collect_list("data").alias("matches"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, j, m in zip(batch["data"], batch["judged"], batch["matches"]):
                rows = list(_cut(data, j, m, crowded))
                yield pd.DataFrame(rows, columns=["key", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"key": "Int64"})

    cut = blocks.select("block", "data").join(judged, "block", "left").join(matches, "block", "left").drop("block").mapInPandas(
        run, "key long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return cut.withColumnRenamed("key", key)
