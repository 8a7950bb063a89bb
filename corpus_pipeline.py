"""Cleans a folder's documents for language-model training and encodes them.

Toxic documents go, one document of each near-duplicate group stays, documents
that repeat benchmark passages go, secrets are masked, and what is left becomes
piece ids. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from palletwise.llm import decontaminate, piece_codec, queries, secret_scan, simhash, toxicity
from palletwise.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled examples do not mark as toxic."""
    scored = toxicity.score_texts(docs, queries.toxicity_index(spark, sf_dir, docs))
    return scored.where(F.col("score") < queries.TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a ten-word passage of the benchmark."""
    found = decontaminate.find_passages(docs, queries.table(spark, sf_dir, "benchmark"))
    return found.where("n_hit = 0").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and `n_chars` counted anew."""
    found = secret_scan.scan(docs, secret_scan.train(secret_scan.samples_from(docs)))
    return secret_scan.redact(found).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to the same text."""
    model = queries.piece_model()
    coded = piece_codec.encode_and_decode(docs, model)
    return coded.select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of `sf_dir` after all stages."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return docs
