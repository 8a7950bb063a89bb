"""Uniformly random shards by a two-pass external shuffle.

The first pass scatters rows into buckets that fit in a task's memory, by a
seeded hash. The second pass permutes each bucket with a Fisher-Yates shuffle,
writes it and deals the permuted rows out to the shards. Buckets
follow each other in one global order, so position modulo the number of shards
gives shards whose row counts differ by at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from palletwise.llm.common import stored

BUCKET_BYTES = 16 << 20


def shuffle_into_shards(
    docs: DataFrame, shards: int, text: str = "text", seed: int = 42, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """All rows of `docs` with `shard` (0 to `shards` - 1) and `slot` (0, 1, ... within its shard).

    The hash covers each row's place in the input as well as its text, so equal
    rows scatter like any others, and NULL or empty texts need no special case.
    An empty table gives an empty result. Input columns named `shard` or `slot`
    are replaced. The order depends on the seed and on how the input is split.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("row"))
    nbytes = F.coalesce(F.octet_length(F.col(f"row.`{text}`")), F.lit(0)) + 64
    total = rows.agg(F.sum(nbytes)).first()[0] or 0
    buckets = max(1, -(-int(total) // bucket_bytes))
    rows = rows.withColumn("n", F.monotonically_increasing_id())
    place = F.xxhash64(F.lit(seed), "n", F.col(f"row.`{text}`"))
    scattered = rows.withColumn("bucket", F.pmod(place, F.lit(buckets)))

    in_order = F.array_sort(F.collect_list(F.struct("n", "row")), lambda a, b: F.signum(a["n"] - b["n"]).cast("int"))
    # Written once, so that a lost executor cannot give rows other places.
    permuted = stored(
        scattered.repartition(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.transform(in_order, lambda r: r["row"]).alias("rows"))
        .select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("i", "row")),
        "permuted_buckets",
    )
    before = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    starts = permuted.groupBy("bucket").count().select("bucket", before.alias("start"))
    # One row per bucket, each of which is far larger than that.
    return permuted.join(F.broadcast(starts), "bucket").withColumn("at", F.col("start") + F.col("i")).select(
        "row.*",
        F.pmod("at", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("at") / shards).cast("long").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as its own folder of Parquet files, in slot order."""
    (
        sharded.repartition("shard")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
