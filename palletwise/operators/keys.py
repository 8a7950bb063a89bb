"""Surrogate keys and key lookups.

`assign_keys` numbers rows under a total order without a global window: the
rows are range-partitioned on the order (plus a salt that splits runs of equal
rows, so a hot key spreads over several tasks), each partition numbers its own
rows, and the per-partition counts -- one row per partition, a bounded table --
give every partition its offset. The partitioned rows are written once before
they are counted, so counts and positions come from the same partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from palletwise.session import materialize

# Files take less room than the rows in them, so this is half of what a scan task reads by default.
PARTITION_BYTES = 64 << 20
_LOW_BITS = (1 << 33) - 1


def partitions_for(df: DataFrame, partition_bytes: int = PARTITION_BYTES) -> int:
    """Partitions that keep near `partition_bytes` of the files that `df` reads, but no fewer than the session's shuffle partitions."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    needed = 0
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() == "LogicalRDD":
            # Checkpointed rows have no known size, but partitions of a sensible one.
            needed += leaf.rdd().getNumPartitions()
        else:
            needed += math.ceil(int(str(leaf.stats().sizeInBytes())) / partition_bytes)
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), needed)


def assign_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    start: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add `key` numbering the rows start+1 .. start+n in ascending `order_by`.

    `order_by` entries are column names (ascending, NULLs first) or Column sort
    orders. Rows equal in every ordering column are interchangeable, so the
    result does not depend on how the input is split. `start` is the highest
    key already in use, as an int or a one-value Column. The number of
    `partitions` follows from the input's size unless it is given.
    """
    n = partitions or partitions_for(df)
    orders = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    # A user-sized range repartition keeps its partition count under AQE, so a
    # partition index is a stable range index.
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *orders, F.col("_tie"))
        .sortWithinPartitions(*orders, F.col("_tie"))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )
    ranged = materialize(ranged, "keys")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(key, (base + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint"))
        .drop("_tie", "_part", "_pos", "_offset")
    )


def max_key(df: DataFrame, key: str) -> int:
    """Highest key in use (0 for an empty table): the start for the next numbering."""
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)


def resolve_key(child: DataFrame, parent: DataFrame, name: str, key: str, parent_name: str | None = None) -> DataFrame:
    """Swap `child[name]` for the parent's `key` by exact name match.

    A name with no parent keeps its row with a NULL key; a name shared by
    several parents gives one row per parent.
    """
    parent_name = parent_name or name
    lookup = parent.select(F.col(parent_name).alias(name), F.col(key))
    return child.join(lookup, name, "left")
