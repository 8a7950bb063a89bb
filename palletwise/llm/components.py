"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from palletwise.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of `edges` (a, b): columns `node`, `root`.

    Alternates the large-star and small-star steps, which link every node to
    the smallest neighbour known so far, until the edges stop changing. Each
    step is a grouped minimum and a join, so no node's neighbours are gathered
    in one place, and each pair of steps is written to the shared folder.
    """
    now = stored(_directed(edges), "component_edges")
    before = None
    while (state := _state(now)) != before:
        before = state
        now = stored(_small_star(_large_star(now)), "component_edges")
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
        now.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    )


def _directed(edges: DataFrame) -> DataFrame:
    """Distinct edges as (hi, lo) with hi > lo; loops drop out."""
    return (
        edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("hi > lo")
        .distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges, which tell whether a step changed them."""
    mixed = F.xxhash64("hi", "lo").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return _directed(both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    return _directed(moved.unionByName(least.select(F.col("hi").alias("a"), F.col("m").alias("b"))))
