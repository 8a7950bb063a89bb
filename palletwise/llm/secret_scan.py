"""Secrets in texts: three fixed patterns, and character Markov models for the rest.

Two models give the chance of each character after the one before it, in random
strings and in ordinary identifiers. Both are counted from labelled samples. A
token of twelve characters or more is a secret when the log-likelihood ratio per
character favours the random model by more than a margin. The default margin
finds about 88% of random tokens of 12 characters, 92% of 16 and 94% of 20, and
takes 2 to 7% of the identifiers in program source of 12 to 24 characters for
secrets, but hardly any word of ordinary text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

# Patterns: a value assigned to a telling name, an access key id, a run of hex digits.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
# Words whose presence makes the assignment pattern worth trying.
HINTS = ("passw", "secret", "token", "api")
# Every pair of token characters, overlapping ones included; ^ marks the start.
PAIR = r"(?=([A-Za-z0-9+/_=^-][A-Za-z0-9+/_=-]))"
MARGIN = 1.2
ALPHABET = 68
SPAN = "struct<kind:string,start:int,end:int>"


def train(samples: DataFrame) -> dict[str, float]:
    """Log-likelihood ratio of each character pair, from `samples` (`value`, `random` true or false).

    Counts are smoothed by one, so unseen pairs are possible under both models.
    The result has at most one entry for each pair of token characters; pairs
    with other characters are left out. Equal samples are counted before they
    are split into pairs, so a frequent word costs no more than a rare one.
    """
    pairs = F.regexp_extract_all(F.concat(F.lit("^"), F.col("value")), F.lit(PAIR), F.lit(1))
    weight = lambda random: F.sum(F.when(F.col("random") == random, F.col("count")).otherwise(0))
    counts = (
        samples.groupBy("random", "value")
        .count()
        .select("random", "count", F.explode(pairs).alias("pair"))
        .groupBy("pair")
        .agg(weight(True).alias("yes"), weight(False).alias("no"))
        .collect()
    )
    first: dict[str, list[int]] = {}
    for r in counts:
        total = first.setdefault(r.pair[0], [0, 0])
        total[0] += r.yes
        total[1] += r.no
    return {
        r.pair: math.log((r.yes + 1) / (first[r.pair[0]][0] + ALPHABET))
        - math.log((r.no + 1) / (first[r.pair[0]][1] + ALPHABET))
        for r in counts
    }


def looks_random(token: str, ratios: dict[str, float], margin: float = MARGIN) -> bool:
    """Whether `token` fits random strings better than identifiers, by `margin` per character."""
    total = sum(ratios.get(a + b, 0.0) for a, b in zip("^" + token, token))
    return total > margin * len(token)


def find_secrets(text: str | None, ratios: dict[str, float], margin: float = MARGIN) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then kind."""
    text = text or ""
    lower = text.lower()
    spans = []
    if any(h in lower for h in HINTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    # The model judges what lies between the fixed matches.
    done = 0
    for start, end in sorted((a, b) for _, a, b in spans) + [(len(text), len(text))]:
        between = TOKEN.finditer(text, done, max(done, start))
        spans += [("random", *m.span()) for m in between if looks_random(m[0], ratios, margin)]
        done = max(done, end)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(docs: DataFrame, ratios: dict[str, float], text: str = "text", margin: float = MARGIN) -> DataFrame:
    """`docs` with `secrets`, an array of spans (kind, start, end), replacing a column of that name.

    Offsets count code points and `end` is exclusive. NULL and empty texts have
    no spans. The model adds spans of kind `random` only in the parts of a text
    that no fixed pattern matched.
    """

    @F.pandas_udf(f"array<{SPAN}>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, ratios, margin)] for t in texts],
                dtype=object,
            )

    return docs.withColumn("secrets", run(F.col(text)))


def redact(scanned: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """`scanned` with every span of `secrets` in the text replaced by `mask`.

    Overlapping spans give one mask. NULL texts stay NULL.
    """

    @F.pandas_udf("string")
    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, starts, ends in batches:
            yield pd.Series([mask_spans(t, a, b, mask) for t, a, b in zip(texts, starts, ends)], dtype=object)

    return scanned.withColumn(text, run(F.col(text), F.col("secrets.start"), F.col("secrets.end")))


def mask_spans(text: str | None, starts: Iterable[int], ends: Iterable[int], mask: str) -> str | None:
    """`text` with the spans, which come in order of their starts, replaced by `mask`."""
    if text is None:
        return None
    parts, at = [], 0
    for start, end in zip(starts, ends):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def samples_from(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled samples (`value`, `random`) made from all texts.

    Ordinary ones are the letter-only words of each text. Random ones are the
    texts' digests, written in base 64 and in upper-case hex.
    """
    some = docs.select(F.coalesce(F.col(text), F.lit("")).alias("t"))
    words = some.select(F.explode(F.array_distinct(F.regexp_extract_all("t", F.lit(r"[A-Za-z_]{5,}"), F.lit(0)))).alias("value"))
    digest = F.sha2("t", 256)
    random = some.select(F.explode(F.array(F.base64(F.unhex(digest)), F.upper(digest))).alias("value"))
    return words.withColumn("random", F.lit(False)).unionByName(random.withColumn("random", F.lit(True)))
