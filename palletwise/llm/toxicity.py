"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over all their words. Words that tell toxic and
other examples apart weigh more, and none is left out. An inverted index lists
the examples that hold each word. For frequent words, whose lists are long, it
also keeps the largest weight in every block of examples. A search adds up the
lists of the other words, and reads the frequent ones only for examples that
could still be among the nearest by their block's largest weights, so its
neighbours are exact. Votes weighted by cosine give a share of toxic
neighbours, and a logistic curve fitted on the examples turns it into a
probability. No text votes on itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from palletwise.llm.common import few_texts_at_once

WORD = re.compile(r"\w+")
# At most this many labelled rows are used to fit the index.
MAX_EXAMPLES = 20_000
# Chi-square at which a word's squared weight doubles.
TELLING_CHI2 = 3.0
# Words in more than this share of the examples count as frequent.
FREQUENT = 1 / 16
BLOCK = 256
NEIGHBOURS = 25
PRIOR_WEIGHT = 1.0
# A neighbour's vote weighs its cosine raised to this power.
SHARPNESS = 2
# At most this many examples set the curve from votes to probabilities.
CALIBRATION_ROWS = 3_000
LEAST_OF_A_LABEL = 10
LEAST_SHARE = 1e-4
# Texts scored together.
_TEXTS = 64


def count_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of each text's distinct words, how often each occurs, and the number of words per text."""
    found = [Counter(WORD.findall((t or "").lower())) for t in texts]
    words = np.array([w for c in found for w in c], object)
    hashes = pd.util.hash_array(words, categorize=False) if len(words) else np.array([], np.uint64)
    return hashes, np.array([n for c in found for n in c.values()], np.int32), np.array([len(c) for c in found], np.int64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each range, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@dataclass
class ToxicityIndex:
    """Examples as unit TF-IDF vectors, listed by word.

    `words` are the sorted hashes of the examples' words, with their `weights`;
    any other word weighs `other`. The examples with word i are
    `rows[starts[i]:starts[i + 1]]`, with their vectors' `values`. Texts that
    are equal share an example: `toxic` of its `labels` are toxic. `own` gives
    the example and label of a document by its id.
    """

    words: np.ndarray
    weights: np.ndarray
    other: float
    starts: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    toxic: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    own: dict[int, tuple[int, int]] = field(repr=False)
    prior: float
    curve: tuple[float, float] | None = None
    _sent: Broadcast | None = field(default=None, repr=False)

    @cached_property
    def column(self) -> np.ndarray:
        """Place of each word among the frequent ones, or -1."""
        often = np.diff(self.starts) > max(FREQUENT * len(self.ids), 1)
        return np.where(often, np.cumsum(often, dtype=np.int32) - 1, -1)

    @cached_property
    def frequent(self) -> np.ndarray:
        """The examples' values for frequent words, one column per word."""
        often = np.flatnonzero(self.column >= 0)
        full = np.zeros((len(self.ids), len(often)), np.float32)
        for column, word in enumerate(often):
            held = slice(self.starts[word], self.starts[word + 1])
            full[self.rows[held], column] = self.values[held]
        return full

    @cached_property
    def bounds(self) -> np.ndarray:
        """The largest value of each frequent word in every block of examples."""
        edges = np.arange(0, len(self.ids), BLOCK)
        return np.maximum.reduceat(self.frequent, edges, axis=0) if len(edges) else self.frequent

    @property
    def vectors(self) -> np.ndarray:
        """The examples' vectors in full, one column per word; for small indexes."""
        full = np.zeros((len(self.ids), len(self.words)), np.float32)
        full[self.rows, np.repeat(np.arange(len(self.words)), np.diff(self.starts))] = self.values
        return full

    def nearest(self, query: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the `k` examples nearest to a vector with one value per word, ties to the lower row."""
        words = np.flatnonzero(query)
        return next(self.search([(words, query[words])], k))

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """As `nearest`, for several vectors, each given by the positions of its words and their weights."""
        scores = np.zeros((len(queries), len(self.ids)), np.float32)
        often = np.zeros((len(queries), self.frequent.shape[1]), np.float32)
        for i, (words, weights) in enumerate(queries):
            column = self.column[words]
            often[i, column[column >= 0]] = weights[column >= 0]
            words, weights = words[column < 0], weights[column < 0]
            sizes = self.starts[words + 1] - self.starts[words]
            at = _ranges(self.starts[words], sizes)
            scores[i] = np.bincount(self.rows[at], self.values[at] * np.repeat(weights, sizes), len(self.ids))
        if scores.size:
            # What the k-th nearest reaches at least; the slack covers rounding.
            enough = -np.partition(-scores, k - 1, axis=1)[:, k - 1] - 1e-5 if len(self.ids) >= k else np.zeros(len(queries))
            edges = np.arange(0, len(self.ids), BLOCK)
            best = np.maximum.reduceat(scores, edges, axis=1) + often @ self.bounds.T
            for block, at in enumerate(edges):
                open_to = np.flatnonzero(best[:, block] >= enough)
                scores[open_to, at : at + BLOCK] += often[open_to] @ self.frequent[at : at + BLOCK].T
        for found in scores:
            least = np.partition(found, len(found) - k)[len(found) - k] if len(found) > k else 0
            rows = np.flatnonzero((found >= least) & (found > 0))
            rows = rows[np.argsort(-found[rows], kind="stable")][:k]
            yield rows, found[rows].astype(float)

    def score_all(self, texts: list[str | None], ids: list[int | None] | None = None) -> Iterator[tuple[float, list[int]]]:
        """For each text the share of toxic votes and the ids of up to five nearest examples; the prior where none is near.

        `ids` name the texts' documents, whose own labels are left out.
        """
        for begin in range(0, len(texts), _TEXTS):
            hashes, counts, sizes = count_words(texts[begin : begin + _TEXTS])
            distinct, number = np.unique(hashes, return_inverse=True)
            place = np.searchsorted(self.words, distinct)
            known = (place < len(self.words)) & (np.append(self.words, np.uint64(0))[place] == distinct)
            weights = np.where(known, np.append(self.weights, 0)[place], self.other)[number] * (1 + np.log(counts))
            place, known = place[number], known[number]
            queries, end = [], 0
            for size in sizes.tolist():
                mine = slice(end, end + size)
                end += size
                norm = np.linalg.norm(weights[mine]) or 1.0
                queries.append((place[mine][known[mine]], weights[mine][known[mine]] / norm))
            names = ids[begin : begin + _TEXTS] if ids else [None] * len(queries)
            # One neighbour more than needed, in case the text itself is one.
            for name, (rows, cosines) in zip(names, self.search(queries, NEIGHBOURS + 1)):
                toxic, labels = self.toxic[rows].astype(float), self.labels[rows].astype(float)
                if name in self.own:
                    row, label = self.own[name]
                    toxic[rows == row] -= label
                    labels[rows == row] -= 1
                    others = labels > 0
                    rows, cosines, toxic, labels = rows[others], cosines[others], toxic[others], labels[others]
                strengths = cosines[:NEIGHBOURS] ** SHARPNESS
                votes = strengths @ (toxic / labels)[:NEIGHBOURS] + PRIOR_WEIGHT * self.prior
                yield float(votes / (strengths.sum() + PRIOR_WEIGHT)), self.ids[rows[:5]].tolist()

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Share of toxic votes and nearest examples of one text."""
        return next(self.score_all([text]))

    def shared(self, spark: SparkSession) -> Broadcast:
        """This index on the executors, sent once however often it is used."""
        if self._sent is None:
            self._sent = spark.sparkContext.broadcast(self)
        return self._sent

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_sent": None}


def _logit(share):
    share = np.clip(share, LEAST_SHARE, 1 - LEAST_SHARE)
    return np.log(share / (1 - share))


def fit_curve(shares: np.ndarray, toxic: np.ndarray) -> tuple[float, float] | None:
    """Slope and offset of the logistic curve that best turns vote shares into chances; None with few examples of a label.

    A weak pull towards the shares themselves keeps the curve finite and rising.
    """
    if min(toxic.sum(), len(toxic) - toxic.sum()) < LEAST_OF_A_LABEL:
        return None
    x = np.column_stack((_logit(shares), np.ones(len(shares))))
    start = np.array([1.0, 0.0])
    w = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(2), x.T @ (toxic - p) - (w - start))
        w += np.clip(step, -1, 1)
    return max(float(w[0]), 1e-3), float(w[1])


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers held by all values of a binary column, without copying them one by one, and how many each value holds."""
    whole = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.binary())
    sizes = pc.binary_length(whole).to_numpy(zero_copy_only=False) // np.dtype(kind).itemsize
    return np.frombuffer(whole.buffers()[2] or b"", kind, int(sizes.sum())), sizes


def _document_counts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """The number of documents that hold each of the sorted hashes `words`."""
    few_texts_at_once(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                found, n = np.unique(count_words(batch["text"].iloc[at : at + _TEXTS].tolist())[0], return_counts=True)
                place = np.searchsorted(known, found)
                same = np.append(known, np.uint64(0))[place] == found
                total[place[same]] += n[same]
        held = np.flatnonzero(total[: len(known)])
        for at in range(0, len(held), 100_000):
            yield pd.DataFrame({"place": held[at : at + 100_000], "n": total[held[at : at + 100_000]]})

    found = docs.select("text").mapInPandas(run, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(len(words), np.int64)
    holders[found["place"].to_numpy()] = found["n"].to_numpy()
    return holders


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, telling: float = TELLING_CHI2) -> ToxicityIndex:
    """Build the index from the texts of `docs` (`doc_id`, `text`) that `labels` (`doc_id`, `toxic`) marks.

    At most `max_examples` labels are used, chosen by a hash of their ids; an id
    with several labels is toxic if one says so. Equal texts, ignoring case,
    are one example. A word's weight follows from the number of documents in
    `docs` that hold it and from the chi-square of its presence against the
    label. Words that no example holds count in a text's length, each as if no
    other document had it. So the driver holds the words of the examples only,
    however many documents there are. Without examples the index scores every
    text 0.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [count_words([t])[:2] for t in batch["text"]]
            yield batch[["tie", "members"]].assign(words=[w.tobytes() for w, _ in found], counts=[n.tobytes() for _, n in found])

    some = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(F.broadcast(chosen), "doc_id")
        .groupBy(F.lower(F.coalesce("text", F.lit(""))).alias("text"))
        .agg(F.collect_list(F.struct("doc_id", F.col("toxic").cast("int").alias("toxic"))).alias("members"))
        .withColumn("tie", F.xxhash64("text"))
        .mapInPandas(run, "tie long, members array<struct<doc_id:long,toxic:int>>, words binary, counts binary")
        .toArrow()
    )
    ties, members = some["tie"].to_numpy(), some["members"].to_pylist()
    hashes, sizes = _joined(some["words"], np.uint64)
    counts, _ = _joined(some["counts"], np.int32)
    del some
    total, n_docs = len(ties), docs.count()
    n_labels = np.array([len(m) for m in members], np.int64)
    n_toxic = np.array([sum(x["toxic"] for x in m) for m in members], np.int64)
    toxic = n_toxic / np.maximum(n_labels, 1)
    positive = toxic.sum()

    words = np.unique(hashes)
    term = np.searchsorted(words, hashes).astype(np.int32)
    del hashes
    holders = _document_counts(docs, words)
    row = np.repeat(np.arange(total, dtype=np.int32), sizes)
    n, hits = np.bincount(term, minlength=len(words)), np.bincount(term, toxic[row], len(words))
    gap = hits - n * positive / max(total, 1)
    spread = n * np.maximum(total - n, 1) * max(positive * (total - positive), 1)
    chi2 = np.divide(gap * gap * float(total) ** 3, spread, out=np.zeros(len(words)), where=n > 0)
    weights = (np.log((1 + n_docs) / (1 + holders)) + 1) * np.sqrt(1 + chi2 / telling)
    weights = weights.astype(np.float32)
    values = (1 + np.log(counts, dtype=np.float32)) * weights[term]
    values /= np.sqrt(np.bincount(row, values * values, total)).astype(np.float32)[row]

    # Examples with the same leading frequent word, mostly of one language, share blocks, which keeps the blocks' largest weights low.
    lead = np.full(total, -1)
    often = np.flatnonzero(n[term] > FREQUENT * total)
    often = often[np.argsort(values[often], kind="stable")]
    lead[row[often]] = term[often]
    ranked = np.lexsort((ties, lead))
    place = np.empty(total, np.int32)
    place[ranked] = np.arange(total)
    order = np.argsort(term, kind="stable")
    index = ToxicityIndex(
        words, weights, float(np.log((1 + n_docs) / 2) + 1), np.append(0, np.cumsum(n)),
        place[row[order]], values[order], n_toxic[ranked], n_labels[ranked],
        np.array([min(x["doc_id"] for x in members[i]) for i in ranked], np.int64),
        {x["doc_id"]: (int(place[i]), x["toxic"]) for i, m in enumerate(members) for x in m},
        float(n_toxic.sum() / max(n_labels.sum(), 1)),
    )
    some = docs.select("doc_id", "text").join(F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_ROWS)), "doc_id").select("doc_id", "text", F.col("toxic").alias("label"))
    judged = score_texts(some, index).select("score", "label").toPandas()
    index.curve = fit_curve(judged["score"].to_numpy(float), judged["label"].to_numpy(float))
    return index


def score_texts(docs: DataFrame, index: ToxicityIndex, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`docs` with `score` (0 to 1, the chance that a text is toxic) and `evidence` (ids of the nearest examples).

    `key` only keeps a labelled document from voting on itself. NULL and empty
    texts, and texts that share no word with an example, get the score of the
    share of toxic examples. Columns with the two names are replaced.
    """
    few_texts_at_once(docs.sparkSession)
    shared = index.shared(docs.sparkSession)

    @F.pandas_udf("score double, evidence array<long>")
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ids in batches:
            yield pd.DataFrame(list(shared.value.score_all(texts.tolist(), ids.tolist())), columns=["score", "evidence"])

    kept = [c for c in docs.columns if c.lower() not in ("score", "evidence")]
    scored = docs.select(*[docs[f"`{c}`"] for c in kept], run(F.col(text), F.col(key).cast("long")).alias("_scored"))
    share = F.least(F.greatest("_scored.score", F.lit(LEAST_SHARE)), F.lit(1 - LEAST_SHARE))
    score = F.col("_scored.score")
    if index.curve:
        slope, offset = index.curve
        score = 1 / (1 + F.exp(-slope * F.log(share / (1 - share)) - offset))
    return scored.select(*[scored[f"`{c}`"] for c in kept], score.alias("score"), "_scored.evidence")
