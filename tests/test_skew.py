"""A hot key holding a third of the rows: results match brute force and do not depend on partitioning."""

from decimal import Decimal

from pyspark.sql import Window, functions as F

from palletwise import jobs
from palletwise.operators.aggregates import top_customers, top_k_per_group
from tests.conftest import data_dir


def test_salted_top_k_matches_a_plain_window_with_a_hot_group(spark):
    rows = [("North", i, Decimal(i % 97)) for i in range(3000)] + [("South", 10_000 + i, Decimal(i % 13)) for i in range(40)]
    df = spark.createDataFrame(rows, "region string, customer_id long, margin decimal(38,2)")
    order = [F.col("margin").desc_nulls_last(), F.col("customer_id").asc()]
    got = top_k_per_group(df, ["region"], order, 10, salt_by=["customer_id"], salt_buckets=16)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("region").orderBy(*order))).filter("rank <= 10")
    assert sorted(map(tuple, got.select("region", "rank", "customer_id").collect())) == sorted(map(tuple, want.select("region", "rank", "customer_id").collect()))


def test_top_customers_with_a_hot_customer(spark):
    # One made-up customer holds a third of all lines.
    lines = [("Central", 1, Decimal("5.00"))] * 600 + [("Central", c, Decimal(c)) for c in range(2, 1202)]
    sales = spark.createDataFrame(lines, "region string, customer_id long, margin decimal(23,2)")
    got = [(r.rank, r.customer_id) for r in top_customers(sales, 3).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 1201), (3, 1200)]


def test_results_do_not_depend_on_shuffle_partitions(spark):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(tuple, getattr(jobs, q)(spark, root).collect())) for q in ("sales_totals", "top_customers_by_margin", "delivery_kpis_by_region", "surrogate_keys")])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
