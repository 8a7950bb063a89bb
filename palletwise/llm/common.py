"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from palletwise.session import workspace

# Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\u000b\f\r"
BLANK_RUN = "[\\x20\\x09-\\x0D]+"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the session's shared folder and read it back.

    Later stages read the files, so a lost executor costs one task and not the
    whole lineage, and they read only the columns that they use.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write `df` once as files bucketed by `key`, so that later joins on `key` leave it where it is."""
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
    table = f"{name}_{uuid.uuid4().hex}"
    df.write.bucketBy(parts, key).option("path", workspace(spark, name)).saveAsTable(table)
    return spark.table(table)


def few_texts_at_once(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most `rows` texts at a time to a Python worker from now on; Spark's default of 10,000 may take it hundreds of megabytes."""
    if int(spark.conf.get(BATCH_ROWS)) > rows:
        spark.conf.set(BATCH_ROWS, str(rows))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def blank_words(text: Column) -> Column:
    """Words of `text` between ASCII white space; none for NULL or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, LOWER)
