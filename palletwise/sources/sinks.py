"""Writers for the star schema: appends with defaults, full refreshes and CSV rejects.

Parquet has no UPDATE, MERGE or constraints, so writers never overwrite a path
they read in the same job; changed tables are written to a new folder or to
dynamically overwritten partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def conform(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Columns matched by name and cast to `schema`; omitted columns take their default or NULL."""
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append_rows(df: DataFrame, path: str, schema: T.StructType, defaults: Mapping[str, object] | None = None) -> None:
    """Append to the table at `path` by column name; existing files are left as they are."""
    conform(df, schema, defaults).write.mode("append").parquet(path)


def append_beside_others(df: DataFrame, path: str) -> None:
    """Append to the table at `path` while other jobs may do the same.

    Spark's own append keeps unfinished files of all writers in one folder,
    which the first to finish removes. Here each writer has a folder of its
    own, hidden from readers, and moves its finished files from there.
    """
    spark = df.sparkSession
    own = f"{path}/_new_{uuid.uuid4().hex}"
    df.write.parquet(own)
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    files = path_of(own).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    for status in files.listStatus(path_of(own)):
        name = status.getPath().getName()
        # Names hold the write's own id, so they never meet.
        if name.startswith("part-") and not files.rename(status.getPath(), path_of(path, name)):
            raise OSError(f"could not move {name} to {path}")
    files.delete(path_of(own), True)


def overwrite(df: DataFrame, path: str) -> None:
    """Replace the table at `path` (a full refresh)."""
    df.write.mode("overwrite").parquet(path)


def refresh(frames: Mapping[str, DataFrame], root: str) -> None:
    """Replace every table under `root` by name, so a rerun over the same input gives the same tables.

    The tables are replaced one after another; a failure part way leaves
    the earlier ones replaced (a multi-table refresh is not atomic).
    """
    for name, df in frames.items():
        overwrite(df, f"{root.rstrip('/')}/{name}")


def overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace only the partitions present in `df`, leaving the others untouched."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def write_rejects(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder of quarantined rows, with a header."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_evolved(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written under older and newer schemas as one table under `schema`.

    Columns missing from older files read as NULL; columns that were dropped
    from the schema are not read.
    """
    return spark.read.schema(schema).parquet(path)
