"""Staged full refresh of the star schema.

Every refresh writes its tables to a folder of its own, a version; the key
checks run on those files. Only when every violation count is zero is the
version added to the list of published ones, as one small file. Readers take the
newest version on the list, so all tables change together, and a refused or
interrupted refresh leaves the previous star as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from palletwise.operators import quality
from palletwise.plans.ingest import LoadCheckError
from palletwise.sources.claims import claim_range
from palletwise.sources.sinks import append_beside_others

PRIMARY_KEYS = {
    "orders": ["order_id"],
    "order_lines": ["order_line_id"],
    "deliveries": ["delivery_id"],
    "storage_costs": ["storage_cost_id"],
    "customers": ["customer_id"],
    "products": ["product_id"],
    "suppliers": ["supplier_id"],
    "dates": ["date"],
}
FOREIGN_KEYS = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("orders", "order_date", "dates", "date"),
    ("order_lines", "order_id", "orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("deliveries", "order_id", "orders", "order_id"),
    ("storage_costs", "product_id", "products", "product_id"),
    ("storage_costs", "cost_date", "dates", "date"),
]
NOT_NULL = [("order_lines", "unit_price"), ("order_lines", "unit_cost")]


def stage(tables: Mapping[str, DataFrame], staging: str) -> dict[str, DataFrame]:
    """Write every table under `staging` and return the staged tables read back."""
    spark = next(iter(tables.values())).sparkSession
    staged = {}
    for name, df in tables.items():
        path = f"{staging}/{name}"
        df.write.mode("overwrite").parquet(path)
        staged[name] = spark.read.schema(df.schema).parquet(path)
    return staged


def checks(staged: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: (check, detail, violations)."""
    rows = []
    for child, col, parent, pkey in FOREIGN_KEYS:
        n = quality.orphans(staged[child], col, staged[parent], pkey).agg(F.count(F.lit(1)).alias("violations"))
        rows.append(n.select(F.lit("fk").alias("check"), F.lit(f"{child}.{col}").alias("detail"), "violations"))
    for table, keys in PRIMARY_KEYS.items():
        n = quality.duplicate_rows(staged[table], keys)
        rows.append(n.select(F.lit("pk").alias("check"), F.lit(table).alias("detail"), "violations"))
    for table, col in NOT_NULL:
        n = staged[table].agg(F.count_if(F.col(col).isNull()).alias("violations"))
        rows.append(n.select(F.lit("not_null").alias("check"), F.lit(f"{table}.{col}").alias("detail"), "violations"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def published_versions(spark: SparkSession, target: str) -> DataFrame:
    """Versions published under `target`: (number, version), none before the first publish."""
    schema = "number long, version string"
    try:
        return spark.read.schema(schema).parquet(f"{target}/published")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_published(spark: SparkSession, target: str, name: str, number: int | None = None) -> DataFrame:
    """Table `name` of the newest star published under `target`, or of the one with that number."""
    versions = published_versions(spark, target)
    if number is not None:
        versions = versions.filter(F.col("number") == number)
    newest = versions.orderBy(F.col("number").desc(), "version").first()
    if newest is None:
        raise LookupError(f"no star is published under {target}")
    return spark.read.parquet(f"{target}/versions/{newest.version}/{name}")


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], target: str, raise_on_violation: bool = True) -> DataFrame:
    """Write a new version of the star, check it, and publish it only if every check passes.

    Returns the check table (one row per check, a bounded report). When a
    check finds violations the version stays unpublished, for inspection, and
    LoadCheckError is raised unless `raise_on_violation` is False.
    """
    version = uuid.uuid4().hex
    result = checks(stage(tables, f"{target}/versions/{version}")).collect()
    report = spark.createDataFrame(result, "check string, detail string, violations bigint")
    failed = [r for r in result if r["violations"]]
    if failed:
        if not raise_on_violation:
            return report
        raise LoadCheckError("publish refused; violations: " + ", ".join(f"{r['check']} {r['detail']}={r['violations']}" for r in failed))
    newest = published_versions(spark, target).agg(F.max("number")).first()[0] or 0
    number = claim_range(spark, f"{target}/numbers", 1, above=newest) + 1
    append_beside_others(spark.createDataFrame([(number, version)], "number long, version string").coalesce(1), f"{target}/published")
    return report
