"""Stock counts to current state and to priced storage-cost rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from palletwise.operators.dimensions import apply_rates
from palletwise.operators.keys import assign_keys

COUNT_KEY = ["warehouse_id", "product_id", "count_date"]
STATE_COLUMNS = [*COUNT_KEY, "count_id", "pallets_stored", "counted_at"]
COST_KEY_ORDER = ["count_date", "warehouse_id", "product_id"]


def latest_counts(counts: DataFrame) -> DataFrame:
    """One row per (warehouse, product, day): the count with the latest counted_at.

    Ties go to the higher count_id. This is a max over a struct, so it is a
    partial (map-side) aggregate: merging rows in any order or batch split
    gives the same table, and a late count with an older counted_at loses.
    """
    best = F.max(F.struct("counted_at", "count_id", "pallets_stored")).alias("_best")
    return counts.groupBy(*COUNT_KEY).agg(best).select(
        *COUNT_KEY,
        F.col("_best.count_id").alias("count_id"),
        F.col("_best.pallets_stored").alias("pallets_stored"),
        F.col("_best.counted_at").alias("counted_at"),
    )


def merge_counts(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of counts into a current-state table by key."""
    rows = batch.select(*STATE_COLUMNS)
    if state is not None:
        rows = state.select(*STATE_COLUMNS).unionByName(rows)
    return latest_counts(rows)


def price_counts(current: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Priced storage rows (no key yet) from current-state counts.

    Counts with NULL pallets or an unknown product are dropped; the rate is the
    category's exact match on the rate card, else the default.
    """
    known = current.filter(F.col("pallets_stored").isNotNull()).join(
        products.select("product_id"), "product_id", "left_semi"
    )
    priced = apply_rates(known, products, rates)
    return priced.select(
        "warehouse_id",
        "product_id",
        F.col("count_date").alias("cost_date"),
        "pallets_stored",
        "cost_per_pallet_day",
        (F.col("pallets_stored") * F.col("cost_per_pallet_day")).cast("decimal(23,4)").alias("daily_cost"),
    )


def storage_costs(counts: DataFrame, products: DataFrame, rates: DataFrame, start: int = 0) -> DataFrame:
    """The storage_costs fact: latest counts, priced, numbered by day, warehouse and product."""
    priced = price_counts(latest_counts(counts), products, rates)
    keyed = assign_keys(priced, "storage_cost_id", COST_KEY_ORDER, start=start)
    return keyed.select("storage_cost_id", *priced.columns)
