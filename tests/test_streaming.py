"""Streaming jobs over several files, stopped and restarted, equal their batch results."""

from pyspark.sql import functions as F

from palletwise import jobs
from palletwise.plans.star import Star
from palletwise.sources.tables import read_table
from palletwise.streaming.deliveries import delivery_kpis_table, start_delivery_kpis, stream_orders
from palletwise.streaming.sales_mart import sales_mart, start_sales_mart
from palletwise.streaming.export import ingested_lines, ingested_rejects, start_export_ingest
from tests.conftest import data_dir


def split_into_files(df, folder, pieces, stop_after, run):
    """Land `df` in `folder` piece by piece, running the stream once part way through."""
    tagged = df.withColumn("_piece", F.abs(F.xxhash64(*df.columns)) % pieces).cache()
    for p in range(pieces):
        tagged.filter(F.col("_piece") == p).drop("_piece").write.mode("append").parquet(folder)
        if p == stop_after:
            run()


def test_delivery_kpi_stream_counts_repeats_once_across_restarts(spark, scratch):
    root = data_dir("odd")
    star = Star(spark, root)
    headers = star.headers
    headers.write.parquet(f"{scratch}/orders")
    headers = spark.read.parquet(f"{scratch}/orders")
    deliveries = read_table(spark, root, "deliveries")
    # Repeated records land in different files, some long after the first copy.
    late_copies = deliveries.sample(fraction=0.2, seed=1)
    feed = f"{scratch}/feed"

    def run():
        start_delivery_kpis(spark, feed, headers, star.customers, f"{scratch}/kpis", f"{scratch}/ckpt", files_per_batch=1).awaitTermination()

    split_into_files(deliveries, feed, 4, 1, run)
    late_copies.write.mode("append").parquet(feed)
    run()
    got = sorted(map(tuple, delivery_kpis_table(spark, f"{scratch}/kpis").collect()))
    want = sorted(map(tuple, jobs.delivery_kpis_by_region(spark, root).collect()))
    assert got == want


def test_export_stream_keeps_repeats_and_loses_nothing_on_restart(spark, scratch):
    root = data_dir("odd")
    star = Star(spark, root)
    raw = read_table(spark, root, "export_rows")
    feed = f"{scratch}/feed"

    def run():
        start_export_ingest(spark, feed, star.products, f"{scratch}/lines", f"{scratch}/rejects", f"{scratch}/ckpt", files_per_batch=1).awaitTermination()

    split_into_files(raw, feed, 5, 2, run)
    run()
    run()  # nothing new: a rerun adds nothing
    got = sorted(map(tuple, ingested_lines(spark, f"{scratch}/lines").collect()))
    want = sorted(map(tuple, star.lines.collect()))
    assert got == want
    reasons = ingested_rejects(spark, f"{scratch}/rejects").groupBy("reject_reason").count()
    batch = star.loaded.rejects.groupBy("reject_reason").count()
    assert sorted(map(tuple, reasons.collect())) == sorted(map(tuple, batch.collect()))


def test_registered_streams_equal_batch(spark):
    root = data_dir("sf0.01")
    assert sorted(map(tuple, jobs.delivery_kpis_stream(spark, root).collect())) == sorted(map(tuple, jobs.delivery_kpis_by_region(spark, root).collect()))
    assert jobs.ingest_export_stream(spark, root).count() == jobs.load_metrics(spark, root).first()["clean"]


def test_sales_mart_counts_reloaded_workbooks_once_across_restarts(spark, scratch):
    root = data_dir("odd")
    star = Star(spark, root)
    raw = read_table(spark, root, "export_rows")
    feed = f"{scratch}/feed"

    def run():
        start_sales_mart(spark, feed, star, f"{scratch}/mart", f"{scratch}/rejects", f"{scratch}/ckpt", files_per_batch=3).awaitTermination()

    split_into_files(raw, feed, 3, 1, run)
    raw.sample(fraction=0.3, seed=1).write.mode("append").parquet(feed)
    run()
    once = Star(spark, root)
    once.export = raw.dropDuplicates(["source_file", "sheet_row"])
    want = once.sales().groupBy("year", "month", "channel", "category").agg(
        F.count(F.lit(1)), F.sum("qty_cartons"), F.coalesce(F.sum("revenue"), F.lit(0)), F.coalesce(F.sum("margin"), F.lit(0))
    )
    assert sorted(map(tuple, sales_mart(spark, f"{scratch}/mart").collect())) == sorted(map(tuple, want.collect()))


def test_no_task_of_the_sales_mart_sums_up_all_partitions(spark, scratch):
    star = Star(spark, data_dir("sf0.001"))
    q = start_sales_mart(spark, f"{data_dir('sf0.001')}/export_rows*", star, f"{scratch}/mart", f"{scratch}/rejects", f"{scratch}/ckpt")
    q.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    last = max(tracker.getJobIdsForGroup(str(q.runId)))
    stages = [tracker.getStageInfo(s) for s in sorted(tracker.getJobInfo(last).stageIds)]
    # The one task that writes the file comes after a stage that adds up the partitions' sums.
    assert [s.numTasks for s in stages[-3:]] == [8, 8, 1]


def test_route_kpis_equal_the_batch_profile(spark):
    root = data_dir("odd")
    got = jobs.delivery_kpis_by_route_month_stream(spark, root).drop("breaches", "breach_pct")
    assert sorted(map(str, got.collect())) == sorted(map(str, jobs.route_delay_profile(spark, root).collect()))


def test_deliveries_wait_for_their_orders(spark, scratch):
    root = data_dir("sf0.001")
    star = Star(spark, root)
    deliveries, export = f"{scratch}/deliveries", f"{scratch}/export"
    raw = read_table(spark, root, "export_rows")

    def run():
        orders = stream_orders(spark, export, star.products)
        start_delivery_kpis(spark, deliveries, orders, star.customers, f"{scratch}/kpis", f"{scratch}/ckpt").awaitTermination()

    raw.limit(0).write.parquet(export)
    read_table(spark, root, "deliveries").write.parquet(deliveries)
    run()
    assert delivery_kpis_table(spark, f"{scratch}/kpis").count() == 0
    raw.write.mode("append").parquet(export)
    run()
    got = sorted(map(tuple, delivery_kpis_table(spark, f"{scratch}/kpis").collect()))
    assert got == sorted(map(tuple, jobs.delivery_kpis_by_region(spark, root).collect()))
