"""Read warehouse tables as Parquet under their declared schema.

Passing `cols` prunes the scan: only those columns reach the reader, and
filters applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, types as T

from palletwise.schemas import RAW_TABLES


EXPORT_PARTITIONS = "spark.palletwise.exportPartitions"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    cols: Sequence[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read table `name` under `root` with its declared schema, keeping `cols`."""
    schema = schema or RAW_TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*cols) if cols else df


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """The accounting export with every cell as text (explicit schema, no inference).

    Its rows are costly to clean. Where the table is a few large row groups,
    set `spark.palletwise.exportPartitions` to deal them out to that many tasks.
    """
    export = read_table(spark, root, "export_rows")
    parts = int(spark.conf.get(EXPORT_PARTITIONS, "0"))
    return export.repartition(parts) if parts > 0 else export


def stream_path(root: str, name: str) -> str:
    """A file-stream source path for table `name`: its file, or the files of its folder."""
    return f"{root.rstrip('/')}/{name}.parquet*"
