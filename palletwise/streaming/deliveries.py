"""Running delivery KPIs per region, or per route and month, over a stream of delivery records.

A repeated delivery record counts once however late it arrives, and a delivery
waits for its order if that comes later. Both need the stream's state to
remember every delivery and order, without a watermark, so no late record is
ever dropped. The state uses RocksDB, which keeps it on disk rather than on the
JVM heap, unless the session names a provider other than Spark's default. Each
batch adds its own sums to those of the batch before it and writes the result
as a version of its own, so a batch replayed after a restart counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from palletwise.functions.rounding import mean, pct
from palletwise.plans.ingest import clean_lines, flag_export
from palletwise.plans.views import delay_hours, on_time
from palletwise.schemas import DELIVERIES, EXPORT_ROWS
from palletwise.sources.versions import read_version, write_version

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
KPI_COLUMNS = ["deliveries", "mean_delay_hours", "on_time_pct", "breaches", "breach_pct"]
ROUTE_MONTH = ("route", "year", "month")
DIMS = {"region": "string", "channel": "string", "route": "string", "year": "int", "month": "int"}
SUMS = {"deliveries": "bigint", "_delay_sum": "decimal(38,2)", "_delay_n": "bigint", "_on_time": "bigint", "_on_time_n": "bigint", "breaches": "bigint"}


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store, unless the session names one other than Spark's default."""
    if spark.conf.get(STATE_STORE, DEFAULT_STORE) == DEFAULT_STORE:
        spark.conf.set(STATE_STORE, ROCKSDB)
    if spark.conf.get(STATE_STORE) == ROCKSDB:
        # A join then keeps one store per partition instead of four.
        spark.conf.set("spark.sql.streaming.join.stateFormatVersion", "3")


def finish_kpis(totals: DataFrame, dims: Sequence[str] = ("region",)) -> DataFrame:
    return totals.select(
        *dims,
        "deliveries",
        mean("_delay_sum", "_delay_n").alias("mean_delay_hours"),
        pct("_on_time", "_on_time_n").alias("on_time_pct"),
        "breaches",
        pct("breaches", "deliveries").alias("breach_pct"),
    )


def _totals_schema(dims: Sequence[str]) -> str:
    return ", ".join(f"{c} {t}" for c, t in [*[(d, DIMS[d]) for d in dims], *SUMS.items()])


def _files(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


def stream_orders(spark: SparkSession, source: str, products: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """Each order's customer and date from a stream of export files, once its first clean line has arrived."""
    lines = clean_lines(flag_export(_files(spark, source, EXPORT_ROWS, files_per_batch), products))
    return lines.filter("customer_id IS NOT NULL").select("order_id", "customer_id", "order_date").dropDuplicates(["order_id"])


def start_delivery_kpis(
    spark: SparkSession,
    source: str,
    headers: DataFrame,
    customers: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    dims: Sequence[str] = ("region",),
):
    """Start the stream over parquet files at `source`; returns the StreamingQuery.

    `headers` is a stream of orders (see `stream_orders`), in which case a
    delivery waits for its order, or a static table that holds them all.
    `dims` are the columns to group by: region, channel, route, or year and month of the order.
    """
    keep_state_on_disk(spark)
    stream = _files(spark, source, DELIVERIES, files_per_batch).dropDuplicates(["delivery_id"])
    matched = stream.join(headers.select("order_id", "customer_id", "order_date"), "order_id").select(
        "customer_id", "route", F.year("order_date").alias("year"), F.month("order_date").alias("month"),
        "temp_excursion", delay_hours().alias("delay_hours"), on_time(2).alias("on_time"),
    )

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(customers.select("customer_id", "region", "channel"), "customer_id")
        totals = rows.groupBy(*dims).agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("delay_hours").alias("_delay_sum"),
            F.count("delay_hours").alias("_delay_n"),
            F.count_if(F.col("on_time")).alias("_on_time"),
            F.count("on_time").alias("_on_time_n"),
            F.count_if(F.col("temp_excursion")).alias("breaches"),
        )
        if batch_id:
            totals = totals.unionByName(read_version(spark, out, _totals_schema(dims), batch_id - 1))
        write_version(totals.groupBy(*dims).agg(*[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()]), out, batch_id)

    writer = matched.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write_totals)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def delivery_kpis_table(spark: SparkSession, out: str, dims: Sequence[str] = ("region",)) -> DataFrame:
    """The KPIs after the latest batch, worst breach rate first."""
    return finish_kpis(read_version(spark, out, _totals_schema(dims)), dims).orderBy(F.col("breach_pct").desc_nulls_last(), *dims)
