"""Exact nearest items by cosine distance that leaves out clusters too far away to matter.

Items are put in clusters around a few centres. All items of a cluster lie
within a known angle of its centre, so the angle between a request and the
centre bounds the distance to every one of them from below. Each request first
looks through its nearest clusters, which gives a distance that its k-th
nearest item can't exceed, and then searches only the clusters whose bound
stays within it. No item that belongs in the answer is left out.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from palletwise.operators.vectors import CANDIDATE_SCHEMA, _bucket, _chunks, _rank, _score_groups, nearest, unit_rows
from palletwise.session import materialize, ship_package

# The driver holds at most this many centres and eight times as many items to place them by.
MAX_CLUSTERS = 1024
_SAMPLE = 8
_ROUNDS = 8
# Covers the rounding of angles.
_SLACK = 1e-6


def place_centres(sample: np.ndarray, clusters: int) -> np.ndarray:
    """Unit vectors in the middle of the sample's clusters (k-means on the sphere)."""
    centres = sample[:clusters]
    for _ in range(_ROUNDS):
        sums = np.zeros_like(centres)
        np.add.at(sums, np.argmax(sample @ centres.T, axis=1), sample)
        filled = np.linalg.norm(sums, axis=1, keepdims=True) > _SLACK
        centres = np.where(filled, unit_rows(sums), centres)
    return centres


def angles(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Angle between each row and each centre."""
    return np.arccos(np.clip(unit_rows(rows) @ centres.T, -1.0, 1.0))


def first_clusters(to_centres: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Which clusters each row visits to see `k` items, nearest centres first."""
    order = np.argsort(to_centres, axis=1)
    seen_before = np.cumsum(sizes[order], axis=1) - sizes[order]
    visits = np.zeros(to_centres.shape, bool)
    np.put_along_axis(visits, order, seen_before < k, axis=1)
    return visits & (sizes > 0)


def near_clusters(to_centres: np.ndarray, sizes: np.ndarray, radii: np.ndarray, farthest: np.ndarray) -> np.ndarray:
    """Which clusters may hold an item within each row's distance `farthest`."""
    reach = np.arccos(np.clip(1.0 - farthest, -1.0, 1.0))[:, None] + _SLACK
    return (to_centres - radii <= reach) & (sizes > 0)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _has_direction(vector: Column) -> Column:
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return (squares > 0) & (squares < float("inf"))


def nearest_by_clusters(
    items: DataFrame,
    queries: DataFrame,
    k: int = 5,
    item_key: str = "product_id",
    query_key: str = "request_id",
    vector: str = "embedding",
    query_chunk_rows: int = 20_000,
    item_block_rows: int = 50_000,
    min_items: int = 50_000,
) -> DataFrame:
    """The same rows as `nearest`, with fewer comparisons where items form clusters.

    Below `min_items` items, comparing with all of them takes less time than
    clustering them, so `nearest` does it.
    Clusters hold the items of the most common width. Requests of another
    width, without a direction (all zeros), or with fewer than `k` comparable
    items are answered by `nearest`.
    """
    spark = items.sparkSession
    ship_package(spark)
    known = items.select(F.col(item_key).alias("item_key"), F.col(vector).alias("embedding")).filter(_has_direction(F.col("embedding")))
    common = known.groupBy(F.size("embedding").alias("width")).count().orderBy(F.col("count").desc(), "width").first()
    if common is None or common["count"] < max(k, min_items):
        return nearest(items, queries, k, item_key, query_key, vector, query_chunk_rows, item_block_rows)
    width, clusters = common["width"], min(MAX_CLUSTERS, math.ceil(math.sqrt(common["count"])))
    known = known.filter(F.size("embedding") == width)
    sample = known.orderBy(F.xxhash64("item_key")).limit(_SAMPLE * clusters).select("embedding").toArrow()
    flat = sample.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    centres = place_centres(unit_rows(flat.reshape(-1, width).astype(np.float64)), clusters)

    @F.pandas_udf("cluster int, angle double")
    def place(vectors: pd.Series) -> pd.DataFrame:
        to_centres = angles(_matrix(vectors), centres)
        return pd.DataFrame({"cluster": np.argmin(to_centres, axis=1).astype(np.int32), "angle": to_centres.min(axis=1)})

    placed = materialize(known.withColumn("_place", place("embedding")).select("item_key", "embedding", "_place.*"), "clusters")
    sizes, radii = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    for r in placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.max("angle").alias("angle")).collect():
        sizes[r["cluster"]], radii[r["cluster"]] = r["n"], r["angle"]
    # A large cluster is searched in several blocks.
    blocks = F.array(*[F.lit(_chunks(int(n), item_block_rows)) for n in sizes])

    @F.pandas_udf("array<int>")
    def first_visits(vectors: pd.Series) -> pd.Series:
        visits = first_clusters(angles(_matrix(vectors), centres), sizes, k)
        return pd.Series([np.flatnonzero(v).astype(np.int32) for v in visits])

    @F.pandas_udf("array<int>")
    def visits_within(vectors: pd.Series, farthest: pd.Series) -> pd.Series:
        visits = near_clusters(angles(_matrix(vectors), centres), sizes, radii, farthest.to_numpy())
        return pd.Series([np.flatnonzero(v).astype(np.int32) for v in visits])

    asked = queries.select(F.col(query_key).alias("query_key"), F.col(vector).alias("embedding"))
    asked = asked.filter(_has_direction(F.col("embedding")) & (F.size("embedding") == width))
    chunks = _chunks(asked.count(), query_chunk_rows)
    # A stated number of partitions keeps small inputs from ending up in one task.
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), chunks * sum(_chunks(int(n), item_block_rows) for n in sizes))
    place_keys = ["cluster", "block", "chunk"]
    block_count = F.get(blocks, F.col("cluster"))
    there = placed.withColumn("block", F.pmod(F.xxhash64("item_key"), block_count).cast("int"))
    there = there.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).repartition(tasks, *place_keys)
    kernel = _score_groups(k, with_fallback=False)

    def search(visitors: DataFrame) -> DataFrame:
        """The best items of the clusters in `visits` for each visitor."""
        spread = visitors.select("query_key", "embedding", F.explode("visits").alias("cluster"))
        spread = spread.withColumn("block", F.explode(F.sequence(F.lit(0), block_count - 1))).withColumn("chunk", _bucket("query_key", chunks))
        pairs = spread.repartition(tasks, *place_keys).groupBy(*place_keys).cogroup(there.groupBy(*place_keys))
        return _rank(pairs.applyInPandas(lambda a, b: kernel(a, b), CANDIDATE_SCHEMA), k, "query_key", "item_key")

    limits = search(asked.withColumn("visits", first_visits("embedding"))).filter(F.col("rank") == k).select("query_key", F.col("distance").alias("farthest"))
    bounded = asked.join(limits, "query_key").withColumn("visits", visits_within("embedding", "farthest"))
    found = search(bounded).select(F.col("query_key").alias(query_key), "rank", F.col("item_key").alias(item_key), "distance")
    others = queries.join(asked.select(F.col("query_key").alias(query_key)), query_key, "left_anti")
    return found.unionByName(nearest(items, others, k, item_key, query_key, vector, query_chunk_rows, item_block_rows))
