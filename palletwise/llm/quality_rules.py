"""Text-quality rules applied as a short-circuit cascade.

Every rule is a Boolean column that is true for a text to reject. A bounded
sample of the rows gives each rule's cost (seconds to evaluate it) and
selectivity (share it rejects). Rules then run in order of rejections per
second, and a text leaves the cascade at the first rule that rejects it. The
order changes the time taken and the rule named, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from palletwise.llm.common import BLANKS, blank_words, let

SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2000


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts that the rules read; a NULL text counts as empty.

    `n_repeat_words` counts words inside three-word windows that occur at least
    twice in the text, the first occurrence included.
    """
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return {
        "n_words": F.size(blank_words(text)).cast("long"),
        "word_chars": F.char_length(F.translate(body, BLANKS, "")).cast("long"),
        "n_symbols": (F.char_length(body) - F.char_length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(blank_words(text)),
    }


def repeated_words(words: Column) -> Column:
    """Number of words covered by three-word windows that occur twice or more.

    Sorting (window hash, position) pairs puts equal windows side by side, so
    the work grows as n log n however often a window repeats.
    """

    def windows(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - 3)
        return F.transform(at, lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i")))

    def repeats(s: Column) -> Column:
        same = lambda x, j: (j >= 0) & (F.get(s, j)["h"] == x["h"])
        found = F.filter(s, lambda x, j: F.coalesce(same(x, j - 1), F.lit(False)) | F.coalesce(same(x, j + 1), F.lit(False)))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    count = let(words, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(
        let(F.sort_array(windows(w)), lambda s: let(repeats(s), covered))))
    return count


def standard_rules() -> dict[str, Column]:
    """Rules over the columns of `text_statistics`, set to keep ordinary prose.

    A text fails when symbols exceed a twentieth of its characters, when over
    four in ten of its lines repeat earlier ones, or when its mean word length
    is outside 2 to 20 characters.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.col("n_symbols") * 20 > F.col("word_chars"),
        "repeated_lines": F.col("n_dup_lines") * 10 > F.col("n_lines") * 4,
        "word_length": (F.col("word_chars") < words * 2) | (F.col("word_chars") > words * 20),
    }


def order_rules(rows: DataFrame, rules: Mapping[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names, most rejections per second first, measured on at most `sample_rows` rows."""
    sample = rows.limit(sample_rows).persist()
    try:
        sample.count()
        worth = {}
        for name, rejects in rules.items():
            began = time.perf_counter()
            rejected, seen = sample.agg(F.count_if(rejects), F.count(F.lit(1))).first()
            worth[name] = rejected / max(seen, 1) / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: (-worth[name], name))


def cascade(rows: DataFrame, rules: Mapping[str, Column], order: list[str]) -> DataFrame:
    """`rows` with `failed_rule`: the first rule, in `order`, that rejects the row, else NULL.

    CASE stops at the first true branch, so later rules are not evaluated for
    a rejected row. A rule that is NULL for a row does not reject it. An input
    column named `failed_rule` is replaced.
    """
    if not order:
        return rows.withColumn("failed_rule", F.lit(None).cast("string"))
    verdict = F.when(rules[order[0]], F.lit(order[0]))
    for name in order[1:]:
        verdict = verdict.when(rules[name], F.lit(name))
    return rows.withColumn("failed_rule", verdict)
