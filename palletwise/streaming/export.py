"""Ingest export rows arriving as a stream of files, with quarantine.

Each micro-batch applies exactly the batch cleaning and matching rules. Clean
lines and rejects are written into a folder per batch id with overwrite, so a
batch replayed after a restart replaces its own output instead of appending
it twice; the file source's checkpoint makes every input file count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palletwise.plans.ingest import LINE_COLUMNS, clean_lines, flag_export, rejects
from palletwise.schemas import EXPORT_ROWS


def start_export_ingest(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    lines_out: str,
    rejects_out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the ingest stream over parquet files at `source`; returns the StreamingQuery."""
    reader = spark.readStream.schema(EXPORT_ROWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    flagged = flag_export(reader.parquet(source), products)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clean_lines(batch).write.mode("overwrite").parquet(f"{lines_out}/batch={batch_id}")
        rejects(batch).write.mode("overwrite").parquet(f"{rejects_out}/batch={batch_id}")
        batch.unpersist()

    writer = flagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_lines(spark: SparkSession, lines_out: str) -> DataFrame:
    return spark.read.parquet(lines_out).select(*LINE_COLUMNS)


def ingested_rejects(spark: SparkSession, rejects_out: str) -> DataFrame:
    return spark.read.parquet(rejects_out).drop("batch")


