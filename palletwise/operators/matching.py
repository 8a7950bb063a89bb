"""Catalogue products for misspelt texts, by the letter pairs that both share.

A text's words become pairs of neighbouring characters, word ends included, so
case, punctuation and word order play no part. Rare pairs weigh more. Texts and
products meet only through a join on shared pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def word_key(text: str) -> F.Column:
    """The words of `text` in lower case and sorted, in any alphabet."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.array_join(F.sort_array(words), " ")


def letter_pairs(df: DataFrame, key: str) -> DataFrame:
    """(key, pair): the distinct neighbouring characters of each `word_key`, blanks marking word ends."""
    padded = F.concat(F.lit(" "), F.col(key), F.lit(" "))
    pairs = F.transform(F.sequence(F.lit(1), F.length(padded) - 1), lambda i: F.substring(padded, i, F.lit(2)))
    return df.select(key, F.explode(F.array_distinct(pairs)).alias("pair"))


def closest_products(texts: DataFrame, products: DataFrame, text: str = "typed") -> DataFrame:
    """(text, product_id) for each distinct text: the product whose name has the highest cosine over letter pairs.

    Ties go to the lower id, and so do texts that share no pair with any
    product. NULL texts are left out.
    """
    asked = texts.select(text).filter(F.col(text).isNotNull()).distinct().withColumn("key", word_key(text))
    names = products.select("product_id", word_key("product_name").alias("name"))
    named = letter_pairs(names.select("name").distinct(), "name")
    total, lowest = products.agg(F.count(F.lit(1)), F.min("product_id")).first()
    weight = named.groupBy("pair").agg(F.log(F.lit(total + 1.0) / F.count(F.lit(1))).alias("w"))
    weighted = named.join(weight, "pair")
    length = weighted.groupBy("name").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    shared = letter_pairs(asked.select("key").distinct(), "key").join(weighted, "pair")
    score = shared.groupBy("key", "name").agg(F.sum(F.col("w") * F.col("w")).alias("dot")).join(length, "name").join(names, "name")
    # The text's own length is the same for all its candidates and cannot change their order.
    rank = F.struct(F.round(F.col("dot") / F.col("length"), 9).alias("score"), (-F.col("product_id")).alias("id"))
    best = score.groupBy("key").agg(F.max(rank).alias("best"))
    return asked.join(best, "key", "left").select(text, F.coalesce(-F.col("best.id"), F.lit(lowest)).alias("product_id"))
