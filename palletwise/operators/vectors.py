"""Product sentences, batch embedding and nearest-product search.

Search never materialises (request, product) pairs as rows. Requests are
split into chunks and products into blocks; each (chunk, block) group meets
in one co-grouped pandas task that scores the chunk against the block with a
matrix product and keeps the k best per request. A final window over at most
blocks x k candidates per request gives the ranking. The approximate search
prunes the blocks: products are clustered by Spark's k-means and each request
visits only its nearest clusters.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F, types as T

from palletwise.operators.aggregates import top_k_per_group
from palletwise.session import materialize, ship_package
from palletwise.sources.sinks import append_beside_others

UNBRANDED = "an unbranded"
CANDIDATE_SCHEMA = "query_key long, item_key long, distance double"
_QUERY_BATCH = 256


def product_sentence(name: str = "product_name", category: str = "category", brand: str = "brand") -> F.Column:
    """'<name>, a <category in lower case> product by <brand or an unbranded>'."""
    by = F.coalesce(F.nullif(F.col(brand), F.lit("")), F.lit(UNBRANDED))
    return F.concat(F.col(name), F.lit(", a "), F.lower(F.col(category)), F.lit(" product by "), by)


def cosine_distance(a: F.Column | str, b: F.Column | str) -> F.Column:
    """1 - a.b / (|a| |b|) in double, as a JVM expression (0 same direction, 2 opposite); NULL for a vector of zeros."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    zero = F.lit(0.0).cast("double")

    def total(arr: F.Column) -> F.Column:
        return F.aggregate(arr, zero, lambda acc, x: acc + x)

    dot = total(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")))
    na = F.sqrt(total(F.transform(a, lambda x: x.cast("double") * x.cast("double"))))
    nb = F.sqrt(total(F.transform(b, lambda x: x.cast("double") * x.cast("double"))))
    return F.lit(1.0) - F.try_divide(dot, na * nb)


def unit_rows(m: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    norms[norms == 0] = 1.0
    return m / norms


def _topk_rows(qids, qmat, iids, imat, k):
    """k best (distance, item id) per query row; ties go to the lower item id.

    Items are put in id order first, so a stable sort on distance breaks ties
    by id. Rows whose k-th distance is not tied are selected for the whole
    batch at once; only rows with a tie at the cut are finished one by one.
    """
    out_q, out_i, out_d = [], [], []
    order = np.argsort(iids, kind="stable")
    iids, imat = iids[order], imat[order]
    inorm = np.linalg.norm(imat, axis=1)
    take = min(k, len(iids))
    for lo in range(0, len(qids), _QUERY_BATCH):
        q = qmat[lo:lo + _QUERY_BATCH]
        ids = qids[lo:lo + _QUERY_BATCH]
        with np.errstate(divide="ignore", invalid="ignore"):
            d = 1.0 - (q @ imat.T) / (np.linalg.norm(q, axis=1)[:, None] * inorm[None, :])
        d = np.where(np.isnan(d), np.inf, d)
        cut = np.partition(d, take - 1, axis=1)[:, take - 1] if take < d.shape[1] else np.max(d, axis=1)
        within = d <= cut[:, None]
        exact = within.sum(axis=1) == take
        if exact.any():
            rows = np.nonzero(exact)[0]
            cols = np.nonzero(within[rows])[1].reshape(len(rows), take)
            dist = np.take_along_axis(d[rows], cols, axis=1)
            rank = np.argsort(dist, axis=1, kind="stable")
            cols = np.take_along_axis(cols, rank, axis=1)
            out_q.extend(np.repeat(ids[rows], take).tolist())
            out_i.extend(iids[cols].ravel().tolist())
            out_d.extend(np.take_along_axis(dist, rank, axis=1).ravel().tolist())
        for row in np.nonzero(~exact)[0]:
            cand = np.nonzero(within[row])[0]
            best = cand[np.argsort(d[row, cand], kind="stable")][:take]
            out_q.extend([ids[row]] * len(best))
            out_i.extend(iids[best].tolist())
            out_d.extend(d[row, best].tolist())
    dist = np.array(out_d, dtype=np.float64)
    dist[np.isinf(dist)] = np.nan
    return out_q, out_i, dist


def _score_groups(k: int, with_fallback: bool):
    """Co-group kernel: queries of a chunk against the items of a block."""

    def score(q: pd.DataFrame, i: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_key": pd.Series([], dtype="int64"), "item_key": pd.Series([], dtype="int64"), "distance": pd.Series([], dtype="float64")})
        if q.empty or i.empty:
            return empty
        iw = i["embedding"].map(lambda v: -1 if v is None else len(v)).to_numpy()
        iids = i["item_key"].to_numpy(dtype=np.int64)
        qw = q["embedding"].map(len).to_numpy()
        parts = []
        for w in np.unique(qw):
            qsel = q[qw == w]
            qids = qsel["query_key"].to_numpy(dtype=np.int64)
            valid = iw == w
            if valid.any():
                imat = np.stack(i["embedding"][valid].to_numpy()).astype(np.float64)
                qmat = np.stack(qsel["embedding"].to_numpy()).astype(np.float64)
                a, b, d = _topk_rows(qids, qmat, iids[valid], imat, k)
                parts.append(pd.DataFrame({"query_key": a, "item_key": b, "distance": d}))
            if with_fallback and (~valid).any():
                # Items that cannot be compared rank after the rest by id, without a distance.
                spare = np.sort(iids[~valid])[:k]
                parts.append(pd.DataFrame({
                    "query_key": np.repeat(qids, len(spare)),
                    "item_key": np.tile(spare, len(qids)),
                    "distance": np.full(len(qids) * len(spare), np.nan),
                }))
        if not parts:
            return empty
        return pd.concat(parts, ignore_index=True)

    return score


def _rank(cands: DataFrame, k: int, query_key: str, item_key: str) -> DataFrame:
    """Final ranking over the per-block candidates: distance, then item id; NULL distances last."""
    cands = cands.withColumn("distance", F.when(F.isnan("distance"), F.lit(None).cast("double")).otherwise(F.col("distance")))
    order = [F.col("distance").asc_nulls_last(), F.col("item_key").asc()]
    ranked = top_k_per_group(cands, ["query_key"], order, k, salt_by=["item_key"], salt_buckets=1)
    return ranked.select(
        F.col("query_key").alias(query_key), F.col("rank").cast("int"), F.col("item_key").alias(item_key), "distance"
    )


def _bucket(col: str, n: int) -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(n)).cast("int")


def _chunks(n: int, rows: int) -> int:
    return max(1, math.ceil(n / rows))


def nearest(
    items: DataFrame,
    queries: DataFrame,
    k: int = 5,
    item_key: str = "product_id",
    query_key: str = "request_id",
    vector: str = "embedding",
    query_chunk_rows: int = 20_000,
    item_block_rows: int = 50_000,
) -> DataFrame:
    """Exact k nearest items per query by cosine distance.

    Queries without a vector give no rows. Items with a NULL or differently
    wide vector rank after the comparable ones, by id, with NULL distance.
    """
    ship_package(items.sparkSession)
    q = queries.filter(F.col(vector).isNotNull()).select(F.col(query_key).alias("query_key"), F.col(vector).alias("embedding"))
    i = items.select(F.col(item_key).alias("item_key"), F.col(vector).alias("embedding"))
    chunks = _chunks(q.count(), query_chunk_rows)
    blocks = _chunks(i.count(), item_block_rows)
    # Group keys on both sides must have one type, or equal keys never meet.
    qg = q.withColumn("chunk", _bucket("query_key", chunks)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    ig = i.withColumn("block", _bucket("item_key", blocks)).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    kernel = _score_groups(k, with_fallback=True)
    cands = qg.groupBy("chunk", "block").cogroup(ig.groupBy("chunk", "block")).applyInPandas(
        lambda a, b: kernel(a, b), CANDIDATE_SCHEMA
    )
    return _rank(cands, k, query_key, item_key)


def approx_nearest(
    items: DataFrame,
    queries: DataFrame,
    k: int = 5,
    item_key: str = "product_id",
    query_key: str = "request_id",
    vector: str = "embedding",
    lists: int | None = None,
    probes: int | None = None,
    seed: int = 7,
    query_chunk_rows: int = 20_000,
) -> DataFrame:
    """Approximate k nearest items through an inverted-file index of k-means clusters.

    Only items as wide as the most common width are indexed. Each query visits
    its `probes` nearest clusters and is scored exactly against their items,
    so every returned distance is the true cosine distance. Queries of another
    width, or whose clusters hold fewer than `k` items, are searched exactly.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    ship_package(items.sparkSession)
    i = items.filter(F.col(vector).isNotNull()).select(F.col(item_key).alias("item_key"), F.col(vector).alias("embedding"))
    width_row = i.groupBy(F.size("embedding").alias("w")).count().orderBy(F.col("count").desc(), "w").first()
    if width_row is None:
        return nearest(items, queries, k, item_key, query_key, vector)
    width = int(width_row["w"])
    i = i.filter(F.size("embedding") == width)
    n_items = i.count()
    lists = lists or max(1, int(round(math.sqrt(n_items))))
    probes = probes or max(1, math.ceil(lists / 6))
    model = KMeans(k=lists, seed=seed, distanceMeasure="cosine", featuresCol="features", predictionCol="cluster", maxIter=20).fit(
        i.withColumn("features", array_to_vector("embedding"))
    )
    assigned = model.transform(i.withColumn("features", array_to_vector("embedding"))).select("item_key", "embedding", "cluster")
    centers = unit_rows(np.array([np.asarray(c) for c in model.clusterCenters()], dtype=np.float64))
    nprobe = min(probes, len(centers))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def probe(vs: pd.Series) -> pd.Series:
        m = unit_rows(np.stack(vs.to_numpy()).astype(np.float64))
        order = np.argsort(-(m @ centers.T), axis=1, kind="stable")[:, :nprobe]
        return pd.Series([row.tolist() for row in order])

    q = queries.filter(F.col(vector).isNotNull() & (F.size(vector) == width)).select(
        F.col(query_key).alias("query_key"), F.col(vector).alias("embedding")
    )
    chunks = _chunks(q.count(), query_chunk_rows)
    qg = q.withColumn("cluster", F.explode(probe("embedding"))).withColumn("chunk", _bucket("query_key", chunks))
    ig = assigned.withColumn("cluster", F.col("cluster").cast("int")).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    kernel = _score_groups(k, with_fallback=False)
    cands = qg.groupBy("cluster", "chunk").cogroup(ig.groupBy("cluster", "chunk")).applyInPandas(
        lambda a, b: kernel(a, b), CANDIDATE_SCHEMA
    )
    found = materialize(_rank(cands, k, query_key, item_key), "approximate_search")
    full = found.filter(F.col("rank") == k).select(query_key)
    short = queries.join(full, query_key, "left_anti")
    return found.join(full, query_key, "left_semi").unionByName(nearest(items, short, k, item_key, query_key, vector))


class HashingEncoder:
    """Deterministic text encoder: signed feature hashing of words and character trigrams.

    A light baseline that needs no model files; any callable mapping a list
    of texts to an (n, dim) array can take its place.
    """

    def __init__(self, dim: int = 384):
        self.dim = dim

    def __call__(self, texts: list[str]) -> np.ndarray:
        import xxhash

        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for row, text in enumerate(texts):
            t = (text or "").lower()
            feats = t.split() + [t[j:j + 3] for j in range(max(0, len(t) - 2))]
            for f in feats:
                h = xxhash.xxh64_intdigest(f)
                out[row, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        return out


def embed(
    df: DataFrame,
    text_col: str,
    encoder_factory: Callable[[], Callable[[list[str]], np.ndarray]],
    out_col: str = "embedding",
) -> DataFrame:
    """Encode `text_col` into unit-length float vectors with the caller's encoder.

    The encoder is built once per task (iterator pandas UDF) and applied to
    whole Arrow batches.
    """

    ship_package(df.sparkSession)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_factory()
        for texts in batches:
            m = unit_rows(np.asarray(encoder(texts.tolist()), dtype=np.float64)).astype(np.float32)
            yield pd.Series(list(m))

    return df.withColumn(out_col, encode(F.col(text_col)))


def embed_new(
    df: DataFrame,
    text_col: str,
    encoder_factory: Callable[[], Callable[[list[str]], np.ndarray]],
    store: str,
    out_col: str = "embedding",
) -> DataFrame:
    """As `embed`, but encode only texts that the folder `store` has no vector for, and add theirs to it.

    `store` keeps one vector per content hash, so equal texts are encoded once
    and a text that comes back later needs no encoder. It serves one encoder;
    give another encoder a folder of its own. NULL counts as an empty text.
    """
    spark = df.sparkSession
    hashed = df.withColumn("_hash", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    schema = "_hash string, vector array<float>"
    texts = hashed.select("_hash", text_col).dropDuplicates(["_hash"])
    try:
        texts = texts.join(spark.read.schema(schema).parquet(store), "_hash", "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    append_beside_others(embed(texts, text_col, encoder_factory, "vector").select("_hash", "vector"), store)
    # Two runs at the same time may both have added a text.
    vectors = spark.read.schema(schema).parquet(store).dropDuplicates(["_hash"]).withColumnRenamed("vector", out_col)
    return hashed.drop(out_col).join(vectors, "_hash", "left").drop("_hash")


def keyed_update(df: DataFrame, updates: DataFrame, key: str, col: str) -> DataFrame:
    """Set `col` from `updates` where the key matches; other rows keep their value."""
    new = updates.select(key, F.col(col).alias("_new"), F.lit(True).alias("_hit"))
    j = df.join(new, key, "left")
    value = F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(col))
    return j.select(*[value.alias(c) if c == col else F.col(c) for c in df.columns])


