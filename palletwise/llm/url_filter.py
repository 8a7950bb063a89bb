"""URL filter: host and path rules first, then a logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from palletwise.llm.common import ascii_lower

FEATURES = 1 << 16
GRAMS = (3, 4, 5)

# Made-up labelled URLs that train the filter: 1 is a URL to block.
LABELLED_URLS = [
    (0, "https://www.cityherald.example/news/local/2024/bridge-repairs"),
    (0, "https://university.example/research/papers/1203"),
    (0, "http://docs.toolkit.example/en/guide/install.html"),
    (0, "https://en.encyclopedia.example/wiki/River_delta"),
    (0, "https://blog.gardener.example/en/2311"),
    (0, "https://m.weather.example/forecast/north?page=2"),
    (0, "https://recipes.kitchen.example/fr/soupe/417"),
    (0, "http://forum.cyclists.example/de/thread/7781/"),
    (0, "https://library.example/es/catalogo/5510#top"),
    (0, "https://museum.example/exhibitions/ancient-maps"),
    (0, "https://www.hospital.example/patients/visiting-hours"),
    (0, "https://schools.example/en/term-dates/2025"),
    (0, "http://m.theatre.example/en/programme/3312.html"),
    (0, "https://www.science-weekly.example/de/4410?utm_source=feed"),
    (0, "https://travel.example/fr/8123?page=2&ref=x"),
    (0, "https://blog.motion.example/en/9034/"),
    (0, "https://stories.example/es/6120"),
    (0, "https://www.standards.example/documents/7001"),
    (1, "http://casino-win.example/en/1201"),
    (1, "https://www.best-casino-bonus.example/slots/free-spins"),
    (1, "https://m.online-casino.example/de/4410.html"),
    (1, "http://free-bets.example/en/77"),
    (1, "https://www.free-bets-today.example/fr/9901?page=2&ref=x"),
    (1, "https://sports-bets.example/odds/win-big"),
    (1, "http://cheap-pills.example/en/5510"),
    (1, "https://blog.cheap-pills-online.example/order/no-prescription"),
    (1, "https://www.diet-pills.example/es/3021#top"),
    (1, "https://poker-win.example/en/jackpot"),
    (1, "http://xxx-cams.example/live/adult"),
    (1, "https://m.adult-xxx.example/en/8123"),
    (1, "https://payday-loans-fast.example/apply/now"),
    (1, "http://free-money-win.example/claim/prize?ref=x"),
    (1, "https://www.replica-watches.example/cheap/rolex"),
    (1, "https://viagra-cheap.example/buy/7781/"),
]


def host_of(url: Column) -> Column:
    """Lower-cased (A-Z) host of a URL; empty for NULL or a URL without `://`."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """Path of a URL, up to the query or fragment; empty for NULL or a URL without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest (verdict, host/path) rule that fits, as struct<rule, verdict>; NULL if none does.

    A rule fits its host and all subdomains when the path starts with its path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _vectors(rows: DataFrame) -> DataFrame:
    """`rows` (host, path) with `features`: hashed character n-grams, marked as host or path."""

    def grams(mark: str, part: Column) -> list[Column]:
        text = F.concat(F.lit("^"), part, F.lit("$"))
        # The look-ahead finds overlapping n-grams in one pass, also in very long URLs.
        return [
            F.transform(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)), lambda g: F.concat(F.lit(mark), g))
            for n in GRAMS
        ]

    words = rows.withColumn("grams", F.concat(*grams("h:", F.col("host")), *grams("p:", F.col("path"))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(words)


def train(labelled: DataFrame, ridge: float = 0.01) -> LogisticRegressionModel:
    """Fit the filter to a small table (`url`, `label`), label 1 for a URL to block."""
    rows = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("label").cast("double"))
    return LogisticRegression(regParam=ridge, maxIter=50).fit(_vectors(rows))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table."""
    return spark.createDataFrame(LABELLED_URLS, "label int, url string")


def filter_urls(
    pages: DataFrame, model: LogisticRegressionModel, rules: Sequence[tuple[str, str]] = (), url: str = "url", threshold: float = 0.5
) -> DataFrame:
    """`pages` with `host`, `path`, `rule`, `block_score` and `verdict` (`allow` or `block`).

    The longest fitting rule decides; where none fits, a block score of at
    least `threshold` blocks. NULL and malformed URLs have an empty host and
    path and get the model's verdict for those. Input columns with the names of
    results are replaced; rows are neither added nor dropped.
    """
    results = {"host", "path", "rule", "block_score", "verdict"}
    kept = [c for c in pages.columns if c.lower() not in results]
    parts = pages.select(F.struct(*[pages[f"`{c}`"] for c in kept]).alias("row"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"))
    scored = model.transform(_vectors(parts))
    ruled = scored.select(
        "row", "host", "path",
        longest_rule(F.col("host"), F.col("path"), rules).alias("by"),
        vector_to_array("probability")[1].alias("block_score"),
    )
    verdict = F.coalesce("by.verdict", F.when(F.col("block_score") >= threshold, "block").otherwise("allow"))
    return ruled.select("row.*", "host", "path", F.col("by.rule").alias("rule"), "block_score", verdict.alias("verdict"))
