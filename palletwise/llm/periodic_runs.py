"""Periodic runs in texts: stretches of words that repeat themselves at least four times.

Short periods are found by comparing each word with the one a fixed lag later.
Longer ones are sought at several scales. At scale k, the hash of k words is
taken at every place, and the smallest hash of every k/2 neighbouring places
is marked. Inside a run whose period lies between k/2 and k, the same places
of each period are marked, so two equal marks one period apart appear for
certain. Such pairs are rare elsewhere. Each pair names a lag, at which the
text's words are compared to extend the match as far as it goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

MIN_LENGTH = 6
MIN_REPEATS = 4
# Periods up to this one are found by direct comparison.
SHORT_PERIOD = 8
# Texts are searched together until they hold this many words.
_WORDS = 1 << 17


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _stretches(words: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the longest stretches with period `lag` that are long enough for a run."""
    breaks = np.flatnonzero(words[:-lag] != words[lag:])
    edges = np.concatenate(([-1], breaks, [len(words) - lag]))
    lengths = np.diff(edges) - 1 + lag
    found = np.flatnonzero(lengths >= max(MIN_LENGTH, MIN_REPEATS * lag))
    return edges[found] + 1, lengths[found]


def _seeds(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of marked hashes that equal an earlier mark between scale/2 and scale words before, and those distances."""
    least, width = hashes, 1
    while width < scale // 2:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    # A place is marked if one of the windows that hold it has its hash as smallest.
    reach = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    span = 1
    while span < width:
        reach = np.maximum(reach[:-span], reach[span:])
        span *= 2
    marks = np.flatnonzero(hashes == reach)
    order = np.lexsort((marks, hashes[marks]))
    marks = marks[order]
    gaps = np.diff(marks)
    near = np.flatnonzero((hashes[marks[1:]] == hashes[marks[:-1]]) & (gaps > scale // 2) & (gaps <= scale))
    return marks[near], gaps[near]


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text, given as word numbers, its runs as rows (start, length, period), by start and then period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    # A number of its own ends each text, so that no match goes on into the next one.
    words = np.concatenate([x for i, t in enumerate(texts) for x in (t, [-1 - i])]) if texts else np.array([], np.int64)
    found = []
    for lag in range(1, min(SHORT_PERIOD, len(words) - 1) + 1):
        at, lengths = _stretches(words, lag)
        text = np.searchsorted(starts, at, "right") - 1
        found.append(np.column_stack((text, at - starts[text], lengths, np.full(len(at), lag))))

    owner, place = np.repeat(np.arange(len(texts)), sizes + 1), np.arange(len(words))
    hashes, scale = _mix(words.view(np.uint64)), 1
    lags = set()
    while True:
        # Hashes of `scale` words make those of twice as many.
        ahead = np.append(hashes[scale:], _mix(place[:scale].view(np.uint64)))[: len(hashes)]
        hashes, scale = _mix(hashes * np.uint64(3) + ahead), scale * 2
        if scale <= SHORT_PERIOD:
            continue
        long_enough = sizes[owner] >= MIN_REPEATS * (scale // 2 + 1)
        hashes, owner, place = hashes[long_enough], owner[long_enough], place[long_enough]
        if not len(hashes):
            break
        at, gaps = _seeds(hashes, scale)
        lags.update(zip(owner[at].tolist(), gaps.tolist()))
    for text, lag in lags:
        at, lengths = _stretches(texts[text], lag)
        found.append(np.column_stack((np.full(len(at), text), at, lengths, np.full(len(at), lag))))

    runs = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also has every multiple of its period; the smallest comes first.
    fresh = np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[: len(runs)]
    runs = runs[fresh]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    return [runs[a:b, 1:] for a, b in zip(cuts, cuts[1:])]


def _collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words without every run's repeats after its first period, joined by blanks."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def _search(texts: list[str | None]) -> Iterator[tuple[list[dict], str]]:
    """Runs and collapsed text of each text."""
    split = [(t or "").encode().split() for t in texts]
    numbers = pd.factorize(np.array([w for s in split for w in s], object))[0] if any(split) else np.array([], np.int64)
    cuts = np.cumsum([len(s) for s in split])[:-1]
    for words, runs in zip(split, find_runs(np.split(numbers.astype(np.int64), cuts))):
        yield [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()], _collapse(words, runs)


def add_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `runs`, an array of (start, length, period) in words, and `collapsed`, the text without repeats.

    Words lie between ASCII white space. A run is a stretch of at least six
    words and four periods that no neighbouring word extends; `period` is its
    smallest. `collapsed` leaves out what follows a run's first period and
    joins the other words by one blank. NULL, empty and blank texts have no
    runs and an empty `collapsed`. Repeated rows stay, and input columns with
    the two names are replaced.
    """

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, done, begin, size = batch.tolist(), [], 0, 0
            for i, t in enumerate(texts):
                size += len(t or "") // 4
                if size > _WORDS or i == len(texts) - 1:
                    done += _search(texts[begin : i + 1])
                    begin, size = i + 1, 0
            yield pd.DataFrame(done, columns=["runs", "collapsed"])

    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    searched = docs.select(*[docs[f"`{c}`"] for c in kept], run(docs[f"`{text}`"]).alias("_found"))
    return searched.select(*[searched[f"`{c}`"] for c in kept], "_found.*")
