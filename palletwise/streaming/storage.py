"""Keep storage costs current as new and corrected stock counts arrive in batches.

One table holds the latest count of each warehouse, product and day with its
price, partitioned by month of the count date. A micro-batch reads only the
months it touches, merges its counts by key (a later counted_at wins, ties to
the higher count_id; an older late count changes nothing) and replaces those
months in one step, counts and costs together. A stop at any point leaves
either the table before the batch or the one after it, and a batch replayed
after it was finished changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from palletwise.operators.dimensions import apply_rates
from palletwise.operators.storage import STATE_COLUMNS, merge_counts
from palletwise.schemas import STOCK_COUNTS
from palletwise.sources.versions import has_change, read_parts, replace_parts

COST_COLUMNS = ["warehouse_id", "product_id", "cost_date", "pallets_stored", "cost_per_pallet_day", "daily_cost"]
PART = "count_month"
TABLE = T.StructType([
    *[f for name in STATE_COLUMNS for f in STOCK_COUNTS.fields if f.name == name],
    T.StructField("cost_per_pallet_day", T.DecimalType(12, 2)),
    T.StructField("daily_cost", T.DecimalType(23, 4)),
    T.StructField(PART, T.StringType()),
])


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, products: DataFrame, rates: DataFrame, table: str) -> None:
    """Merge one batch of counts into `table`, unless that batch is already in it.

    A key whose latest count has no pallets or an unknown product keeps its
    row without a daily_cost, since a later batch must still know its counted_at.
    """
    if has_change(spark, table, batch_id):
        return
    month = F.date_format("count_date", "yyyy-MM")
    # A batch holds few months; naming them lets the merge read no others.
    months = [r[0] for r in batch.select(month).distinct().collect()]
    if not months:
        return
    merged = merge_counts(read_parts(spark, table, TABLE, PART, months), batch)
    known = products.select("product_id", F.lit(True).alias("_known"))
    rated = apply_rates(merged.join(known, "product_id", "left"), products, rates)
    keep = F.col("_known") & F.col("pallets_stored").isNotNull()
    cost = F.when(keep, (F.col("pallets_stored") * F.col("cost_per_pallet_day")).cast("decimal(23,4)"))
    replace_parts(rated.select(*STATE_COLUMNS, "cost_per_pallet_day", cost.alias("daily_cost"), month.alias(PART)), table, PART, batch_id)


def start_storage_costs(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    rates: DataFrame,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the incremental storage-cost stream over parquet files at `source`.

    `table` and `checkpoint` belong together: a new checkpoint needs a new table.
    """
    reader = spark.readStream.schema(STOCK_COUNTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, products, rates, table)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def storage_costs_table(spark: SparkSession, table: str) -> DataFrame:
    """The current storage_costs rows (keys that dropped out are skipped)."""
    rows = read_parts(spark, table, TABLE, PART).filter(F.col("daily_cost").isNotNull())
    return rows.withColumnRenamed("count_date", "cost_date").select(*COST_COLUMNS)
