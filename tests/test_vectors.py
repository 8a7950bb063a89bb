"""Vector search against a brute-force ranking; approximate recall; embedding."""

import math

import numpy as np
from pyspark.sql import Window, functions as F

from palletwise import jobs
from palletwise.operators.cluster_search import angles, near_clusters, nearest_by_clusters, place_centres
from palletwise.operators.vectors import HashingEncoder, approx_nearest, cosine_distance, embed, embed_new, keyed_update, nearest
from palletwise.sources.tables import read_table
from tests.conftest import data_dir


def brute_force(items, queries, k):
    """Every pair scored in the JVM and ranked by a window: the plain definition."""
    q = queries.filter(F.col("embedding").isNotNull()).select("request_id", F.col("embedding").alias("qv"))
    pairs = q.crossJoin(items.select("product_id", F.col("embedding").alias("iv")))
    comparable = F.col("iv").isNotNull() & (F.size("iv") == F.size("qv"))
    scored = pairs.withColumn("distance", F.when(comparable, cosine_distance("qv", "iv")))
    w = Window.partitionBy("request_id").orderBy(F.col("distance").asc_nulls_last(), "product_id")
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select("request_id", "rank", "product_id", "distance")


def same_ranking(got, want):
    g = {(r.request_id, r.rank): (r.product_id, r.distance) for r in got.collect()}
    w = {(r.request_id, r.rank): (r.product_id, r.distance) for r in want.collect()}
    assert g.keys() == w.keys()
    for key, (pid, dist) in w.items():
        assert g[key][0] == pid, key
        assert (dist is None and g[key][1] is None) or abs(g[key][1] - dist) < 1e-9


def test_cosine_distance_ends(spark):
    df = spark.createDataFrame([([1.0, 2.0], [2.0, 4.0]), ([1.0, 0.0], [-3.0, 0.0])], "a array<float>, b array<float>")
    d = [r[0] for r in df.select(cosine_distance("a", "b")).collect()]
    assert abs(d[0]) < 1e-12 and abs(d[1] - 2) < 1e-12


def test_exact_search_matches_brute_force_on_odd_rows(spark):
    # Made-up vectors: a NULL one, a wrong width, exact ties and an opposite vector.
    items = spark.createDataFrame([
        (1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, None), (5, [1.0, 1.0]), (6, [-1.0, 0.0, 0.0]),
    ], "product_id long, embedding array<float>")
    queries = spark.createDataFrame([(10, [1.0, 0.0, 0.0]), (11, [0.5, 0.5]), (12, None)], "request_id long, embedding array<float>")
    got = nearest(items, queries, k=5)
    same_ranking(got, brute_force(items, queries, 5))
    assert [r.product_id for r in got.filter("request_id = 10").orderBy("rank").collect()] == [1, 3, 2, 6, 4]
    assert got.filter("request_id = 12").count() == 0


def test_exact_search_matches_brute_force_on_tables(spark):
    root = data_dir("sf0.01")
    items, queries = read_table(spark, root, "products"), read_table(spark, root, "search_requests")
    same_ranking(nearest(items, queries, 5, query_chunk_rows=7, item_block_rows=100), brute_force(items, queries, 5))
    assert jobs.search_products(spark, root).count() == 5 * queries.filter("embedding IS NOT NULL").count()


def test_approximate_search_recall(spark):
    root = data_dir("sf0.1")
    items, queries = read_table(spark, root, "products"), read_table(spark, root, "search_requests")
    exact = {}
    for r in nearest(items, queries, 5).collect():
        exact.setdefault(r.request_id, set()).add(r.product_id)
    approx = approx_nearest(items, queries, 5).collect()
    found = {}
    for r in approx:
        found.setdefault(r.request_id, []).append(r.product_id)
    assert all(len(v) == len(set(v)) == 5 for v in found.values())
    recall = np.mean([len(set(found.get(q, [])) & ids) / len(ids) for q, ids in exact.items()])
    assert recall >= 0.9, recall
    vec = {r.product_id: r.embedding for r in items.collect()}
    qv = {r.request_id: r.embedding for r in queries.collect()}
    for r in approx[:50]:
        a, b = np.array(qv[r.request_id], dtype=float), np.array(vec[r.product_id], dtype=float)
        assert abs(1 - a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) - r.distance) < 1e-6


def test_embedding_is_unit_length_and_deterministic(spark, scratch):
    texts = spark.createDataFrame([(1, "Golden Mango, a tropical product by an unbranded"), (2, "Golden Mango, a tropical product by an unbranded"), (3, "Lime")], "product_id long, product_text string")
    out = {r.product_id: r.embedding for r in embed(texts, "product_text", lambda: HashingEncoder(16)).collect()}
    assert out[1] == out[2] and len(out[3]) == 16
    assert all(abs(math.sqrt(sum(x * x for x in v)) - 1) < 1e-5 for v in out.values())
    stored = jobs.embed_products(spark, data_dir("sf0.01"), f"{scratch}/products")
    assert stored.count() == 600 and stored.filter(F.size("embedding") != 384).count() == 0
    assert spark.read.parquet(f"{scratch}/products").columns == read_table(spark, data_dir("sf0.01"), "products").columns


def test_keyed_update_leaves_other_rows(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "k long, name string, v int")
    upd = spark.createDataFrame([(2, None), (3, 30)], "k long, v int")
    assert sorted(map(tuple, keyed_update(df, upd, "k", "v").collect())) == [(1, "a", 1), (2, "b", None)]


def test_exact_search_with_many_ties_across_chunks_and_blocks(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(40, 8))
    # Made-up vectors: every base vector appears several times, so distances tie often.
    rows = [(i, [float(x) for x in base[i % 40]]) for i in range(1, 301)] + [(301, None), (302, [1.0, 2.0])]
    items = spark.createDataFrame(rows, "product_id long, embedding array<float>")
    queries = spark.createDataFrame([(q, [float(x) for x in rng.normal(size=8)]) for q in range(60)], "request_id long, embedding array<float>")
    got = nearest(items, queries, k=7, query_chunk_rows=13, item_block_rows=50)
    same_ranking(got, brute_force(items, queries, 7))


def test_text_search_end_to_end_ranks_matching_names_first(spark, scratch):
    root = data_dir("sf0.01")
    stored = jobs.embed_products(spark, root, f"{scratch}/products")
    products = stored.join(read_table(spark, root, "products").select("product_id", "product_name"), "product_id")
    # A made-up search text, encoded with the same encoder as the catalogue.
    texts = spark.createDataFrame([(1, "mango, a tropical product")], "request_id long, query_text string")
    queries = embed(texts, "query_text", lambda: HashingEncoder(384))
    top = nearest(products, queries, k=3).join(products.select("product_id", "product_name"), "product_id").collect()
    assert len(top) == 3 and all("mango" in r.product_name.lower() for r in top)


def test_approximate_search_answers_requests_of_every_width(spark):
    # Made-up vectors: most have three numbers, a few have two.
    items = spark.range(40).selectExpr("id AS product_id", "IF(id < 34, array(float(id), 1f, 2f), array(float(id), 1f)) AS embedding")
    asked = spark.range(4).selectExpr("id AS request_id", "CASE id WHEN 0 THEN array(1f, 2f) WHEN 1 THEN array(1f) WHEN 2 THEN array(3f, 1f, 2f) END AS embedding")
    ranks = {}
    for r in approx_nearest(items, asked, 5).collect():
        ranks.setdefault(r.request_id, []).append(r["rank"])
    assert {k: sorted(v) for k, v in ranks.items()} == {i: [1, 2, 3, 4, 5] for i in range(3)}


def test_cluster_search_gives_the_same_items_as_brute_force(spark):
    rng = np.random.default_rng(5)
    # Made-up vectors in twenty tight groups, some repeated, and odd ones: NULL, all zeros, another width.
    middles = rng.normal(size=(20, 6))
    rows = [(i, [float(x) for x in middles[i % 20] + 0.05 * rng.normal(size=6)]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(30)] + [(500, None), (501, [0.0] * 6), (502, [1.0, 2.0])]
    items = spark.createDataFrame(rows, "product_id long, embedding array<float>")
    asked = [(q, [float(x) for x in rng.normal(size=6)]) for q in range(40)] + [(40, None), (41, [3.0, 1.0])]
    queries = spark.createDataFrame(asked, "request_id long, embedding array<float>")
    same_ranking(nearest_by_clusters(items, queries, 7, query_chunk_rows=13, item_block_rows=9, min_items=0), brute_force(items, queries, 7))
    few = items.filter("product_id IN (1, 2, 500, 502)")
    same_ranking(nearest_by_clusters(few, queries, 5, min_items=0), brute_force(few, queries, 5))
    assert nearest_by_clusters(items.limit(0), queries, 5, min_items=0).count() == 0
    # A request without a direction has no distances.
    still = spark.createDataFrame([(1, [0.0] * 6)], queries.schema)
    assert [(r.product_id, r.distance) for r in nearest_by_clusters(items, still, 2, min_items=0).orderBy("rank").collect()] == [(0, None), (1, None)]


def test_cluster_search_matches_brute_force_on_tables(spark):
    root = data_dir("sf0.1")
    items, queries = read_table(spark, root, "products"), read_table(spark, root, "search_requests")
    same_ranking(nearest_by_clusters(items, queries, 5, min_items=0), brute_force(items, queries, 5))


def test_far_clusters_are_left_out():
    rng = np.random.default_rng(6)
    # Made-up vectors in thirty tight groups.
    items = np.repeat(rng.normal(size=(30, 16)), 50, axis=0) + 0.02 * rng.normal(size=(1500, 16))
    centres = place_centres(items[rng.permutation(1500)] / 4, 40)
    to_centres = angles(items, centres)
    own = to_centres.argmin(axis=1)
    sizes = np.bincount(own, minlength=40)
    radii = np.array([to_centres[own == c, c].max() if sizes[c] else 0 for c in range(40)])
    visits = near_clusters(to_centres, sizes, radii, np.full(1500, 0.001))
    assert visits[np.arange(1500), own].all()
    assert (visits * sizes).sum() < 0.2 * 1500 * 1500


def test_second_embedding_run_encodes_only_new_texts(spark, scratch):
    encoded = spark.sparkContext.accumulator(0)

    def factory():
        encoder = HashingEncoder(8)

        def encode(texts):
            encoded.add(len(texts))
            return encoder(texts)

        return encode

    rows = [(1, "Lime"), (2, "Mango"), (3, "Lime"), (4, None), (5, "")]
    first = {r.id: r.embedding for r in embed_new(spark.createDataFrame(rows, "id long, text string"), "text", factory, f"{scratch}/store").collect()}
    assert encoded.value == 3 and first[1] == first[3] and first[4] == first[5]
    rows[1] = (2, "Green mango")
    second = {r.id: r.embedding for r in embed_new(spark.createDataFrame(rows, "id long, text string"), "text", factory, f"{scratch}/store").collect()}
    assert encoded.value == 4
    assert second[2] != first[2] and all(second[i] == first[i] for i in (1, 3, 4, 5))
