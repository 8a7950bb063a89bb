"""The corpus operators applied to a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from palletwise.llm import decontaminate, html_text, labelled_pages, minhash_join, passage_dedup, piece_codec, quality_rules, secret_scan, sharding, simhash, toxicity, url_filter
from palletwise.session import prepare

SHARDS = 24
TOXIC = 0.3
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` of the folder `root`."""
    return prepare(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat ten-word passages of the benchmark."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and the verdict of the quality cascade."""
    docs = table(spark, root, "documents")
    stats = docs.select("doc_id", *[c.alias(n) for n, c in quality_rules.text_statistics(F.col("text")).items()])
    rules = quality_rules.standard_rules()
    judged = quality_rules.cascade(stats, rules, quality_rules.order_rules(stats, rules))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("failed_rule").isNull()).alias("kept"), "failed_rule",
    )


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt at random into 24 shards whose row counts differ by at most one."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and verdict of each page's URL."""
    pages = table(spark, root, "pages").select("page_id", "url")
    model = url_filter.train(url_filter.labelled_urls(spark))
    judged = url_filter.filter_urls(pages, model, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document, as counts per kind and spans."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, secret_scan.train(secret_scan.samples_from(docs)))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("random"),
    )


def _held_out(doc_id: str = "doc_id"):
    """Rows kept for measuring accuracy, which no model learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_index(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.ToxicityIndex:
    """Index of the labelled documents, without the held-out ones."""
    return toxicity.fit(docs, table(spark, root, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(docs, toxicity_index(spark, root, docs))
    return scored.select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence",
    )


def piece_model() -> bytes:
    """Content of the model file (under a megabyte) in the driver's folder $TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of each document and the text that they decode to, as digests."""
    model = piece_model()
    docs = table(spark, root, "documents").select("doc_id", "text")
    coded = piece_codec.encode_and_decode(docs, model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    found = html_text.extract(pages, html_text.train(labelled_pages.PAGES))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of earlier documents."""
    cut = passage_dedup.remove_repeated_passages(table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of each document by the similarity of its five-word shingles."""
    found = minhash_join.near_duplicates(table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
