"""Surrogate keys against a brute-force numbering, under different input splits."""

import os
from collections import Counter

from pyspark.sql import Window, functions as F

from palletwise.operators.keys import assign_keys, max_key, partitions_for, resolve_key


def sample(spark):
    # Repeated and NULL keys on purpose: equal rows are interchangeable.
    rows = [(3, "b"), (1, "a"), (2, None), (2, None), (None, "z"), (1, "a"), (5, "e"), (4, "d")] * 7
    return spark.createDataFrame(rows, "k long, v string")


def test_numbering_is_gapless_ordered_and_split_independent(spark):
    df = sample(spark)
    brute = df.withColumn("id", F.row_number().over(Window.orderBy(F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first())) + 10)
    want = Counter(tuple(r) for r in brute.select("id", "k", "v").collect())
    for parts in (1, 3, 11):
        got = assign_keys(df.repartition(parts), "id", ["k", "v"], start=10)
        assert Counter(tuple(r) for r in got.select("id", "k", "v").collect()) == want


def test_next_key_follows_the_highest(spark):
    existing = spark.createDataFrame([(5000,), (17,)], "id long")
    assert max_key(existing, "id") == 5000
    assert max_key(existing.limit(0), "id") == 0


def test_resolve_key_keeps_unmatched_and_repeats_shared_names(spark):
    child = spark.createDataFrame([(1, "Acme"), (2, "Nobody"), (3, None), (4, "Twin")], "product_id long, supplier_name string")
    parent = spark.createDataFrame([(10, "Acme"), (20, "Twin"), (21, "Twin")], "supplier_id long, supplier_name string")
    got = sorted(tuple(r) for r in resolve_key(child, parent, "supplier_name", "supplier_id").select("product_id", "supplier_id").collect())
    assert got == [(1, 10), (2, None), (3, None), (4, 20), (4, 21)]


def test_partitions_grow_with_the_bytes_read(spark, scratch):
    spark.range(200_000).selectExpr("id", "xxhash64(id) AS v").write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    size = sum(os.path.getsize(f"{scratch}/rows/{f}") for f in os.listdir(f"{scratch}/rows") if f.endswith(".parquet"))
    assert partitions_for(rows) == 8
    assert partitions_for(rows.filter("v > 0"), size // 20) in (20, 21)
    assert 40 <= partitions_for(rows.unionByName(rows), size // 20) <= 42
    assert partitions_for(rows.checkpoint()) < 100
    numbered = assign_keys(rows, "k", ["v"])
    assert numbered.agg({"k": "max"}).first()[0] == 200_000
