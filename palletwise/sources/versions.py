"""Tables that change in one step, though Parquet files can't be replaced that way.

A partitioned table keeps every change's partitions in a folder of their own
and lists them in one small file, which is written last. Readers take each
partition from its newest listed change. A change that stops part way is not on
the list, so it is as if it had never begun.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def _listed(spark: SparkSession, table: str) -> DataFrame:
    """(change, part) for every partition that a finished change wrote."""
    schema = "change long, part string"
    try:
        return spark.read.schema(schema).parquet(f"{table}/changes")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def has_change(spark: SparkSession, table: str, change: int) -> bool:
    """Whether `change` is finished, so that a repeat of it has nothing to do."""
    return bool(_listed(spark, table).filter(F.col("change") == change).limit(1).count())


def read_parts(spark: SparkSession, table: str, schema: T.StructType, by: str, parts: list[str] | None = None) -> DataFrame:
    """The rows of `table`, or of its partitions `parts`, as of the last finished change."""
    newest = _listed(spark, table).groupBy("part").agg(F.max("change").alias("change"))
    if parts is not None:
        newest = newest.filter(F.col("part").isin(parts))
    # One path per partition, so that no file of an older change is even listed.
    paths = [f"{table}/data/change={r.change}/{by}={r.part}" for r in newest.collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table}/data").parquet(*paths).select(*schema.names)


def replace_parts(df: DataFrame, table: str, by: str, change: int) -> None:
    """Replace the partitions present in `df` together, under the number `change`, which must be above all finished ones."""
    spark, data = df.sparkSession, f"{table}/data/change={change}"
    # Few files per partition, and several for a large one.
    df.hint("rebalance", by).write.mode("overwrite").partitionBy(by).parquet(data)
    parts = spark.read.schema(df.schema).parquet(data).select(F.lit(change).cast("long").alias("change"), F.col(by).alias("part")).distinct()
    parts.repartition(1).write.mode("append").parquet(f"{table}/changes")


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Keep a small table's rows as a whole under a version number; writing the same number again replaces them."""
    # One file, so that a version appears as a whole. Only its finished rows meet in one task, not the sums that lead to them.
    df.repartition(1).write.mode("overwrite").parquet(f"{path}/batch={version}")


def read_version(spark: SparkSession, path: str, schema: str, version: int | None = None) -> DataFrame:
    """The small table kept under `path` as of `version`, or its latest one."""
    if version is None:
        # By file names, since a version may hold no rows.
        version = max(int(re.search(r"/batch=(\d+)/", f)[1]) for f in spark.read.schema(schema).parquet(path).inputFiles())
    return spark.read.schema(schema).parquet(f"{path}/batch={version}")
