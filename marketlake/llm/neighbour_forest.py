"""Approximate nearest neighbours from a forest of random-projection trees.

Every inner node of a tree splits space at the median of a random projection.
A query walks all trees at once, through one priority queue that always opens
the node reached by the least crossing of splits. It stops after a number of
leaves that is measured, not guessed: enough that a sample of queries finds the
wanted share of its true neighbours. The rows of these leaves are then ranked
by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import matrix, sound_vectors, stored

# Rows of a leaf, at least, as long as the sample allows that many leaves.
LEAF_ROWS = 1024
# Rows that a leaf needs in the sample, so that its bounds are near the medians.
LEAF_SAMPLE = 16
# Rows and queries that one task compares at a time, at most about.
BLOCK = 8192
SEED = 7


@dataclass
class Forest:
    """Projections by tree and level, and the split of each node by tree, level and place in the level."""

    directions: np.ndarray
    splits: list[list[np.ndarray]]

    @property
    def leaves(self) -> int:
        """Leaves of one tree."""
        return 1 << self.directions.shape[1]


def plant(sample: np.ndarray, trees: int, depth: int) -> Forest:
    """Trees of ``depth`` levels whose nodes split the sample's rows in halves."""
    directions = np.random.default_rng(SEED).normal(size=(trees, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    splits = []
    for tree in directions:
        node, levels = np.zeros(len(sample), dtype=np.int64), []
        for level, direction in enumerate(tree):
            place = sample @ direction
            by_node = np.lexsort((place, node))
            counts = np.bincount(node, minlength=1 << level)
            middle = np.cumsum(counts) - counts + counts // 2
            levels.append(place[by_node[np.minimum(middle, len(sample) - 1)]])
            node = 2 * node + (place > levels[-1][node])
        splits.append(levels)
    return Forest(directions, splits)


def leaves_of(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """The leaf of each row in every tree, numbered through all trees."""
    found = []
    for tree, (directions, levels) in enumerate(zip(forest.directions, forest.splits)):
        node = np.zeros(len(rows), dtype=np.int32)
        for direction, split in zip(directions, levels):
            node = 2 * node + (rows @ direction > split[node])
        found.append(node + tree * forest.leaves)
    return np.stack(found, axis=1).astype(np.int32)


def walk(forest: Forest, query: np.ndarray) -> Iterator[int]:
    """All leaves of all trees, those first that the query reaches with the least crossing of splits."""
    places = forest.directions @ query
    queue = [(0.0, 0, 0, tree) for tree in range(len(places))]
    while queue:
        crossed, level, node, tree = heapq.heappop(queue)
        if level == places.shape[1]:
            yield node + tree * forest.leaves
            continue
        gap = places[tree, level] - forest.splits[tree][level][node]
        own = 2 * node + int(gap > 0)
        heapq.heappush(queue, (crossed, level + 1, own, tree))
        heapq.heappush(queue, (crossed + gap * gap, level + 1, own ^ 1, tree))


def closest(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of each query as (query, row, distance), ties to the smaller id.

    A matrix product picks the rows that can be among them; these are measured directly.
    """
    squares, k = (rows * rows).sum(axis=1), min(k, len(rows))
    of, at, far = [], [], []
    for start in range(0, len(queries), 256):
        rough = squares - 2 * queries[start:start + 256] @ rows.T
        bound = np.partition(rough, k - 1, axis=1)[:, k - 1]
        bound += 1e-9 * (squares.max() + (queries[start:start + 256] ** 2).sum(axis=1))
        for i, query in enumerate(queries[start:start + 256]):
            near = np.flatnonzero(rough[i] <= bound[i])
            distance = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], distance))[:k]
            of.append(np.full(len(best), start + i))
            at.append(near[best])
            far.append(distance[best])
    return np.concatenate(of), np.concatenate(at), np.concatenate(far)


def _first_of(rows: DataFrame, key: str, order: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each key; tasks drop what can't be among them before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).filter(F.col("rank") <= k)


def _few_copies(rows: DataFrame, k: int) -> DataFrame:
    """At most ``k`` rows of each vector, those with the smallest ids, each id once."""
    copies = Window.partitionBy("vector").orderBy("id")
    rows = rows.withColumn("place", F.dense_rank().over(copies)).filter(F.col("place") <= k)
    return rows.withColumn("before", F.lag("id").over(copies)).filter("before is null or before != id").select("id", "vector")


def _leaves_needed(forest: Forest, points: DataFrame, queries: DataFrame, length: int, k: int, recall: float,
                   tried: int) -> int:
    """Leaves to open so that ``tried`` queries find the share ``recall`` of their true neighbours."""
    some = queries.orderBy(F.xxhash64("key"), "key").limit(tried).toArrow()
    keys, vectors = some.column("key").to_numpy(), matrix(some.column("vector"), length)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("id").to_numpy()
                of, at, far = closest(vectors, matrix(batch.column("vector"), length), ids, k + 1)
                yield pa.record_batch([pa.array(keys[of]), pa.array(ids[at]), pa.array(far), batch.column("leaves").take(
                    pa.array(at))], ["key", "id", "score", "leaves"])

    near = points.mapInArrow(compare, "key long, id long, score double, leaves array<int>")
    near = _first_of(near.filter("id != key"), "key", ["score", "id"], k)
    wanted: dict[int, list[set[int]]] = {}
    for row in near.select("key", "leaves").collect():  # at most tried * k rows
        wanted.setdefault(row["key"], []).append(set(row["leaves"]))
    opened = []
    for key, vector in zip(keys.tolist(), vectors):
        missing = wanted.get(key, [])
        for n, leaf in enumerate(walk(forest, vector), start=1):
            if not missing:
                break
            left = [leaves for leaves in missing if leaf not in leaves]
            opened += [n] * (len(missing) - len(left))
            missing = left
    return int(np.quantile(opened, recall, method="higher")) if opened else 1


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = 10, recall: float = 0.95, trees: int = 4,
                       sample: int = 1 << 16, tried: int = 256, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest other rows found for each row where ``asked`` holds.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id. Trees are planted on about ``sample`` rows, but hold every row.
    ``tried`` queries are also compared with all rows, to learn how many leaves
    it takes to find the share ``recall`` of the true neighbours.

    Equal vectors are searched once, and only the ids that can be among the
    nearest take part, so a vector with many copies costs no more than others.
    Vectors that are null, empty or all zero, hold a null or non-finite
    component or have another length than most take no part, nor do null ids.
    Rows that repeat an id and vector count once. With fewer than ``k`` other
    rows all are returned; an empty table gives an empty result.
    """
    rows, length = sound_vectors(vectors.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
        F.coalesce(asked, F.lit(False)).alias("asked")), zero=False)
    asking = stored(rows.filter("asked").select("id", "vector").distinct(), "asking")
    queries = stored(asking.groupBy("vector").agg(F.min("id").alias("key")), "queries")
    points = stored(_few_copies(rows.select("id", "vector"), k + 1), "points")

    n = points.count()
    share = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample / max(n, 1)))
    chosen = matrix(points.filter(share).select("vector").toArrow().column("vector"), length)
    depth = max(0, int(np.log2(max(1, min(n // LEAF_ROWS, len(chosen) // LEAF_SAMPLE)))))
    forest = plant(chosen, trees, depth)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = leaves_of(forest, matrix(batch.column("vector"), length)).tolist()
            yield pa.record_batch([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], [*batch.schema.names, "leaves"])

    vector = rows.schema["vector"].dataType.simpleString()
    points = stored(points.mapInArrow(place, f"id long, vector {vector}, leaves array<int>"), "placed")
    opened = _leaves_needed(forest, points, queries, length, k, recall, tried)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [[leaf for leaf, _ in zip(walk(forest, query), range(opened))]
                      for query in matrix(batch.column("vector"), length)]
            yield pa.record_batch([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], [*batch.schema.names, "leaves"])

    queries_at = stored(queries.select("key", "vector").mapInArrow(
        search, f"key long, vector {vector}, leaves array<int>"), "searched")
    found = _compare_in_leaves(queries_at, points, length, k + 1, vector)
    found = _first_of(found, "key", ["score", "id"], k + 1).select("key", F.col("id").alias("near"), "score")
    answers = asking.join(queries, "vector").select("id", "key").join(found, "key").filter("near != id")
    return _first_of(answers, "id", ["score", "near"], k).select(
        F.col("id").alias("query_id"), "rank", F.col("near").alias("id"), "score")


def _compare_in_leaves(queries: DataFrame, points: DataFrame, length: int, k: int, vector: str) -> DataFrame:
    """``(key, id, score)`` of the nearest points that each query meets in its leaves.

    Queries and points of a leaf meet in blocks of bounded size, each pair in one block.
    """
    def at_leaf(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(F.explode("leaves").alias("leaf"), F.col(key).alias("id"), "vector")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))

    # One row per leaf of the forest, which the sample bounds.
    sizes = stored(blocks(queries, "n_queries").join(blocks(points, "n_points"), "leaf"), "leaves")
    sized = lambda rows: rows.join(F.broadcast(sizes.toDF(*sizes.columns)), "leaf")
    own = lambda n: F.pmod(F.xxhash64("id", F.lit("block")), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = sized(at_leaf(queries, "key")).select("*", own("n_queries").alias("i"), every("n_points").alias("j"))
    right = sized(at_leaf(points, "id")).select("*", every("n_queries").alias("i"), own("n_points").alias("j"))

    def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"key": [], "id": [], "score": []})
        ids = there["id"].to_numpy()
        of, at, far = closest(np.array(asked["vector"].tolist(), dtype=np.float64),
                              np.array(there["vector"].tolist(), dtype=np.float64), ids, k)
        return pd.DataFrame({"key": asked["id"].to_numpy()[of], "id": ids[at], "score": far})

    block = ["leaf", "i", "j"]
    met = left.groupBy(*block).cogroup(right.groupBy(*block)).applyInPandas(compare, "key long, id long, score double")
    # Trees may lead a query to the same point more than once.
    return met.groupBy("key", "id").agg(F.min("score").alias("score"))
