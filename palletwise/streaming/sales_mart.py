"""Monthly sales per channel and category, kept current as export workbooks arrive.

The stream's state remembers every workbook row seen, without a watermark, so a
row loaded again counts once however late it comes. Each batch adds its own sums
to the mart of the batch before it and writes the result as a version of its own:
a batch replayed after a restart replaces its version and counts nothing twice.
A version is a few rows per month, whatever the size of the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from palletwise.plans.ingest import clean_lines, flag_export, rejects
from palletwise.plans.star import Star
from palletwise.plans.views import line_money
from palletwise.schemas import EXPORT_ROWS
from palletwise.sources.versions import read_version, write_version
from palletwise.streaming.deliveries import keep_state_on_disk

GROUP = ["year", "month", "channel", "category"]
SUMS = {"lines": "bigint", "cartons": "bigint", "revenue": "decimal(38,2)", "margin": "decimal(38,2)"}
MART = "year int, month int, channel string, category string, " + ", ".join(f"{c} {t}" for c, t in SUMS.items())


def _total(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in SUMS.items()])


def batch_sales(lines: DataFrame, star: Star) -> DataFrame:
    """Sums of clean lines per month of their order, channel and category."""
    money = line_money()
    days = star.calendar.select(F.col("date").alias("order_date"), "year", "month")
    rows = (
        lines.join(star.customers.select("customer_id", "channel"), "customer_id")
        .join(star.products.select("product_id", "category"), "product_id")
        .join(F.broadcast(days), "order_date")
    )
    return _total(rows.select(*GROUP, F.lit(1).alias("lines"), F.col("qty_cartons").alias("cartons"), money["revenue"].alias("revenue"), money["margin"].alias("margin")))


def start_sales_mart(
    spark: SparkSession,
    source: str,
    star: Star,
    mart: str,
    rejects_out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the stream over export files at `source`; rejected rows go to `rejects_out` with their reason."""
    keep_state_on_disk(spark)
    reader = spark.readStream.schema(EXPORT_ROWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fresh = reader.parquet(source).dropDuplicates(["source_file", "sheet_row"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_export(batch, star.products).persist()
        rejects(flagged).write.mode("overwrite").parquet(f"{rejects_out}/batch={batch_id}")
        total = batch_sales(clean_lines(flagged), star)
        if batch_id:
            total = _total(total.unionByName(read_version(spark, mart, MART, batch_id - 1)))
        write_version(total, mart, batch_id)
        flagged.unpersist()

    writer = fresh.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def sales_mart(spark: SparkSession, mart: str) -> DataFrame:
    """The mart after the latest batch."""
    return read_version(spark, mart, MART)
