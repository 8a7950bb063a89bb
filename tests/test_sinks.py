"""Writers: appends by name with defaults, schema evolution, partition overwrites and refreshes."""

import datetime as dt

from pyspark import TaskContext
from pyspark.sql import functions as F, types as T

from palletwise.schemas import QUERY_AUDIT, QUERY_AUDIT_V1
from palletwise.sources.sinks import append_rows, conform, overwrite_partitions, read_evolved, refresh
from palletwise.sources.versions import read_version, write_version

TARGET = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("unit", T.StringType()), T.StructField("price", T.DecimalType(12, 2)),
])


def test_append_matches_by_name_casts_and_fills_defaults(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "a", "tray", None)], TARGET).write.parquet(path)
    batch = spark.createDataFrame([("3.50", "b", "2")], "price string, name string, id string")
    append_rows(batch, path, TARGET, {"unit": "carton"})
    rows = sorted(tuple(r) for r in spark.read.schema(TARGET).parquet(path).collect())
    assert [r[:3] for r in rows] == [(1, "a", "tray"), (2, "b", "carton")]
    assert str(rows[1][3]) == "3.50"
    assert conform(batch, TARGET).schema == TARGET


def test_old_and_new_log_files_read_as_one_table(spark, scratch):
    t = dt.datetime(2024, 1, 5, 10, 0)
    spark.createDataFrame([(1, t, "q", "SELECT 1", None, 3)], QUERY_AUDIT_V1).write.parquet(f"{scratch}/log/v1")
    spark.createDataFrame([(2, t, "q", None, "boom", "m", '{"kind":"sql"}')], QUERY_AUDIT).write.parquet(f"{scratch}/log/v2")
    rows = sorted(tuple(r) for r in read_evolved(spark, f"{scratch}/log/v*", QUERY_AUDIT).collect())
    assert rows == [(1, t, "q", "SELECT 1", None, None, None), (2, t, "q", None, "boom", "m", '{"kind":"sql"}')]


def test_partition_overwrite_leaves_other_partitions(spark, scratch):
    path = f"{scratch}/p"
    spark.createDataFrame([("2024-01", 1), ("2024-02", 2)], "m string, v int").write.partitionBy("m").parquet(path)
    overwrite_partitions(spark.createDataFrame([("2024-02", 20)], "m string, v int"), path, ["m"])
    assert sorted((r.m, r.v) for r in spark.read.parquet(path).collect()) == [("2024-01", 1), ("2024-02", 20)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_refresh_replaces_every_table(spark, scratch):
    refresh({"a": spark.range(3), "b": spark.range(1)}, scratch)
    refresh({"a": spark.range(2)}, scratch)
    assert spark.read.parquet(f"{scratch}/a").count() == 2 and spark.read.parquet(f"{scratch}/b").count() == 1


def test_a_version_is_one_file_but_computed_by_many_tasks(spark, scratch):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    write_version(spark.range(0, 80, 1, 8).select(task("id").alias("task")), f"{scratch}/t", 0)
    stored = read_version(spark, f"{scratch}/t", "task int")
    assert len(stored.inputFiles()) == 1 and stored.distinct().count() == 8
