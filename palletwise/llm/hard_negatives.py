"""Hard negatives for contrastive training, found through an inverted multi-index.

Each half of a vector is given the nearest code of that half's codebook, and
the pair of codes is the vector's cell. No product of a query with a vector of
a cell can exceed the sum of two half scores: the query's product with the
code, plus its length times the largest distance of any vector to that code.
A search takes the cells in falling order of this bound from a heap over the
two sorted lists of half scores, and stops once no cell left can change what it
found, so its results are exact.

Cells are packed into blocks that grow with the square root of the table. Each
query first searches its own block, and then those whose bound is high enough.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from palletwise.llm.common import stored

# Rows that the codebooks are fitted on. Every row is indexed.
SAMPLE_ROWS = 10_000
# Rows in a block, as a multiple of the square root of all rows.
BLOCK_FACTOR = 32
_ROUNDS = 8
_PRODUCTS = 1 << 22


def integer_vectors(items: DataFrame, vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """Usable rows of `items`, with each component x of `vector` as floor(scale * x).

    Rows with a NULL label or vector, or any NULL or non-finite component, drop out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = items.where(F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    return usable.withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


@dataclass
class Codebooks:
    """Codes of both halves of the vectors, and the vectors' layout in bytes."""

    codes: tuple[np.ndarray, np.ndarray]
    dtype: str
    width: int

    def matrix(self, vectors: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(vectors), self.dtype).reshape(len(vectors), self.width)

    def halves(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.width // 2
        return matrix[:, :half].astype(float), matrix[:, half:].astype(float)

    def nearest(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's cell and its distances to both codes."""
        cell, distances = 0, []
        for part, codes in zip(self.halves(matrix), self.codes):
            code = _nearest(part, codes)
            cell = cell * len(codes) + code
            distances.append(np.linalg.norm(part - codes[code], axis=1))
        return cell, np.column_stack(distances)


def _nearest(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (np.square(codes).sum(1) - 2 * rows @ codes.T).argmin(1)


def _fit_codes(rows: np.ndarray, k: int) -> np.ndarray:
    """`k` codes by Lloyd's algorithm from evenly spread rows."""
    codes = rows[np.linspace(0, len(rows) - 1, k).astype(int)].copy()
    for _ in range(_ROUNDS):
        code = _nearest(rows, codes)
        counts = np.bincount(code, minlength=k)
        sums = np.zeros_like(codes)
        np.add.at(sums, code, rows)
        codes[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codes


@dataclass
class Cells:
    """Which cells there are, the blocks that hold them, and the largest distance to each code."""

    books: Codebooks
    radii: tuple[np.ndarray, np.ndarray]
    blocks: np.ndarray
    cells: np.ndarray

    def half_scores(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each half, the largest product of each query with any vector of each code; the slack covers rounding."""
        found = []
        for part, codes, radius in zip(self.books.halves(queries), self.books.codes, self.radii):
            size = np.linalg.norm(part, axis=1)[:, None]
            found.append(part @ codes.T + size * radius + 1e-9 * size * (np.linalg.norm(codes, axis=1) + radius) + 1e-6)
        return found

    def open_blocks(self, queries: np.ndarray, least: np.ndarray) -> list[np.ndarray]:
        """Blocks that may hold a vector whose product with the query is `least` or more."""
        starts = np.flatnonzero(np.append(True, np.diff(self.blocks) > 0))
        first, second = np.divmod(self.cells, len(self.books.codes[1]))
        found, step = [], max(1, _PRODUCTS // len(self.cells))
        for at in range(0, len(queries), step):
            one, two = self.half_scores(queries[at : at + step])
            bounds = np.maximum.reduceat(one[:, first] + two[:, second], starts, axis=1)
            found += [self.blocks[starts[b >= x]] for b, x in zip(bounds, least[at : at + step])]
        return found


def products(matrix: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; one that doesn't fit 64 bits is an error."""
    most = float(np.abs(matrix.astype(float)).max(initial=0)) * float(np.abs(query.astype(float)).max(initial=0)) * len(query)
    if most < 2**53:
        return (matrix.astype(float) @ query.astype(float)).astype(np.int64)
    if most < 2**62:
        return matrix.astype(np.int64) @ query.astype(np.int64)
    return np.array([int(x) for x in matrix.astype(object) @ query.astype(object)], np.int64)


def visit(one: np.ndarray, two: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Pairs of positions in `one` and `two`, with their sums, largest sum first."""
    first, second = np.argsort(-one), np.argsort(-two)
    a, b = one[first].tolist(), two[second].tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, first[i], second[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


@dataclass
class Range:
    """The best `k` rows with a score from `low` to `high`, best first and ties to the smaller id."""

    k: int
    low: float
    high: float
    best: list[tuple[int, int]]

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows whose score is in range."""
        fit = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if len(fit) > self.k:
            fit = fit[np.lexsort((ids[fit], -scores[fit]))[: self.k]]
        if len(fit):
            self.best = sorted(self.best + list(zip((-scores[fit]).tolist(), ids[fit].tolist())))[: self.k]
            if len(self.best) == self.k:
                self.low = max(self.low, -self.best[-1][0])


class Block:
    """The rows of one block, by cell."""

    def __init__(self, rows: pd.DataFrame, cells: Cells):
        rows = rows.sort_values("cell", kind="stable")
        vectors = cells.books.matrix(rows["vector"])
        self.whole = products if vectors.dtype == np.int64 else lambda m, q: m @ q
        self.vectors = vectors if vectors.dtype == np.int64 else vectors.astype(float)
        self.ids, self.labels, self.cells = rows["id"].to_numpy(), rows["label"].to_numpy(), cells
        found, starts = np.unique(rows["cell"].to_numpy(), return_index=True)
        self.places = dict(zip(found.tolist(), zip(starts.tolist(), np.append(starts[1:], len(rows)).tolist())))
        self.codes = [np.unique(x) for x in np.divmod(found, len(cells.books.codes[1]))]

    def search(self, query: np.ndarray, bounds: list[np.ndarray], anchor, label, same: bool, ranges: list[Range]) -> None:
        """Fill `ranges` with rows of the query's label, or of other labels, stopping when no cell left can add any."""
        left, one, two = len(self.places), *self.codes
        for bound, i, j in visit(bounds[0][one], bounds[1][two]):
            if not left or all(bound < r.low for r in ranges):
                return
            place = self.places.get(int(one[i]) * len(self.cells.books.codes[1]) + int(two[j]))
            if place is None:
                continue
            left -= 1
            rows = slice(*place)
            scores, ids = self.whole(self.vectors[rows], query), self.ids[rows]
            fit = (self.labels[rows] == label) & (ids != anchor) if same else self.labels[rows] != label
            for r in ranges:
                r.offer(scores[fit], ids[fit])


def _index(items: DataFrame, sample_rows: int) -> tuple[DataFrame, Cells, int] | None:
    """The rows with their blocks, the cells, and the number of copies that each block needs."""
    size = F.size("vector")
    most = F.coalesce(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))), F.lit(0.0))
    n, anchors, width, top = items.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(size), F.max(most)).first()
    if not n:
        return None
    dtype, kind = next((d, k) for d, k, end in (("<i2", "smallint", 2**15), ("<i4", "int", 2**31), ("<i8", "bigint", math.inf)) if top < end)
    width += width % 2
    spread = items.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toPandas()["vector"]
    sample = np.zeros((len(spread), width))
    for row, vector in zip(sample, spread):
        row[: len(vector)] = vector
    # As many cells as the square root of the rows, so both cells and rows in them grow alike.
    k = max(1, min(round(n**0.25), len(sample) // 8))
    half = width // 2
    books = Codebooks((_fit_codes(sample[:, :half], k), _fit_codes(sample[:, half:], k)), dtype, width)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = np.zeros((len(batch), width), dtype)
            for row, vector in zip(matrix, batch["vector"]):
                row[: len(vector)] = vector
            cell, far = books.nearest(matrix)
            yield batch.assign(vector=[r.tobytes() for r in matrix], cell=cell, far1=far[:, 0], far2=far[:, 1])

    plain = items.select("id", "label", "anchor", F.col("vector").cast(f"array<{kind}>").alias("vector"))
    types = f"id long, label {items.schema['label'].dataType.simpleString()}, anchor boolean, vector binary, cell long, far1 double, far2 double"
    coded = stored(plain.mapInPandas(assign, types), "coded_vectors")

    cells = coded.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("far1").alias("far1"), F.max("far2").alias("far2")).toPandas()
    cells = cells.sort_values("cell")
    radii = tuple(np.zeros(k) for _ in range(2))
    for radius, code, far in zip(radii, np.divmod(cells["cell"].to_numpy(), k), (cells["far1"], cells["far2"])):
        np.maximum.at(radius, code, far)
    block_rows = max(1, math.ceil(BLOCK_FACTOR * math.sqrt(n)))
    plan, block, filled = [], 0, 0
    for cell, count in zip(cells["cell"].tolist(), cells["n"].tolist()):
        if filled and filled + count > block_rows:
            block, filled = block + 1, 0
        parts = -(-count // block_rows)
        plan.append((cell, block, parts))
        block, filled = (block + parts, 0) if parts > 1 else (block, filled + count)
    held = np.array([(b + i, cell) for cell, b, parts in plan for i in range(parts)])
    # One row per cell, of which there are about as many as the square root of the rows.
    blocks = coded.sparkSession.createDataFrame(plan, "cell long, first int, parts int")
    rows = coded.join(F.broadcast(blocks), "cell").withColumn("block", (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).cast("int"))
    return rows.select("id", "label", "anchor", "vector", "cell", "block"), Cells(books, radii, held[:, 0], held[:, 1]), max(1, -(-anchors // block_rows))


def _meet(rows: DataFrame, asked: DataFrame, copies: int, search, types: str) -> DataFrame:
    """`search(rows, queries)` for each block and the queries sent to it, at most about a block's size at a time."""
    spread = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    sent = asked.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(copies)).cast("int"))
    return spread.groupBy("block", "part").cogroup(sent.groupBy("block", "part")).applyInPandas(search, types)


def _best(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The `k` highest scores of each group with their `rank`, ties to the smaller `other`."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    items: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Hard negatives for the rows of `items` (`id`, `label`, `vector`: whole numbers) that `anchor` chooses.

    An anchor's positives are the `positives` other rows of its label with the
    highest inner products. A positive's negatives are the `negatives` rows of
    other labels with the highest products among those within `window` percent
    of the positive's. Ties go to the smaller id. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    Rows with a NULL in any of the three columns take no part. Missing
    components of shorter vectors count as 0. Repeated rows are ranked each on
    its own, but an anchor is used once, under its smallest label, and no row
    with its id is its positive. An empty table gives an empty result.
    """
    spark = items.sparkSession
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    usable = items.select(F.col("id").cast("long").alias("id"), "label", F.coalesce(anchor, F.lit(False)).alias("anchor"), "vector").dropna()
    index = _index(usable, sample_rows)
    if index is None:
        return spark.createDataFrame([], result)
    rows, cells, copies = index
    shared = spark.sparkContext.broadcast(cells)

    def find_positives(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            index, queries = Block(block, shared.value), shared.value.books.matrix(asked["vector"])
            one, two = shared.value.half_scores(queries)
            for i, (anchor, label, least) in enumerate(zip(asked["id"], asked["label"], asked["least"])):
                best = Range(positives, least, math.inf, [])
                index.search(queries[i].astype(index.vectors.dtype), [one[i], two[i]], anchor, label, True, [best])
                found += [(anchor, other, -score) for score, other in best.best]
        return pd.DataFrame(found, columns=["id", "other", "score"])

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(blocks=shared.value.open_blocks(shared.value.books.matrix(batch["vector"]), batch["least"].to_numpy(float)))

    kind = usable.schema["label"].dataType.simpleString()
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "block")).alias("a")).select("id", "a.*")
    anchors = stored(anchors, "anchors")
    home = anchors.withColumn("least", F.lit(-math.inf))
    near = stored(_meet(rows, home, copies, find_positives, "id long, other long, score long"), "near_positives")
    # The last of enough positives at home is a floor for those of other blocks.
    floor = near.groupBy("id").agg(F.when(F.count(F.lit(1)) >= positives, F.min("score")).cast("double").alias("floor"))
    asked = anchors.join(floor, "id", "left").select("id", "label", "vector", F.col("block").alias("home"), F.coalesce("floor", F.lit(-math.inf)).alias("least"))
    routed = asked.mapInPandas(route, f"id long, label {kind}, vector binary, home int, least double, blocks array<int>")
    away = routed.withColumn("block", F.explode("blocks")).where("block != home").drop("blocks", "home")
    far = _meet(rows, away, copies, find_positives, "id long, other long, score long")
    chosen = stored(_best(near.unionByName(far), ["id"], positives).select("id", "other", "score"), "positives")

    low, high = window

    def find_negatives(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            index, queries = Block(block, shared.value), shared.value.books.matrix(asked["vector"])
            one, two = shared.value.half_scores(queries)
            for i, (anchor, label, scores) in enumerate(zip(asked["id"], asked["label"], asked["scores"])):
                ranges = [Range(negatives, -(-low * int(s) // 100), high * int(s) // 100, []) for s in scores]
                index.search(queries[i].astype(index.vectors.dtype), [one[i], two[i]], anchor, label, False, ranges)
                found += [(anchor, int(s), other, -score) for s, r in zip(scores, ranges) for score, other in r.best]
        return pd.DataFrame(found, columns=["id", "positive_score", "other", "score"])

    # A negative positive score leaves no room between the window's ends.
    scores = chosen.where("score >= 0").groupBy("id").agg(F.collect_set("score").alias("scores"))
    asked = anchors.join(scores, "id").select("id", "label", "vector", "scores", (F.array_min("scores") * low / 100).alias("least"))
    routed = asked.mapInPandas(route, f"id long, label {kind}, vector binary, scores array<long>, least double, blocks array<int>")
    met = _meet(rows, routed.withColumn("block", F.explode("blocks")).drop("blocks"), copies, find_negatives, "id long, positive_score long, other long, score long")
    best = _best(met, ["id", "positive_score"], negatives)
    return chosen.select("id", F.col("other").alias("positive_id"), F.col("score").alias("positive_score")).join(best, ["id", "positive_score"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
