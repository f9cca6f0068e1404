"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree cuts the space by random directions, one per level; a node splits
at the median of the sample vectors that reach it.  Below the levels that the
sample can fill, a node splits at the projection of its ancestor's sample
mean, so trees grow with the table while the model stays small.  A query walks
all trees through one priority queue, nearest regions first, until it has
visited a given share of all leaves; the vectors there are compared exactly.
That happens in rounds: the score a neighbour must reach is known from the
nearest leaves, so the many others send little.
Vectors of each length have a forest of their own.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import begin, land

TREES = 6
# Share of all leaves that a query visits.  It decides recall: vectors without
# clusters have no small neighbourhood, so a fixed number of leaves would find
# less and less as the table grows.
VISITED = 0.12
LEAST_VISITED = 24
# Each round visits so many times the leaves of the one before; the first, the least.
GROWTH = 3
# Vectors that a leaf holds on average, and the levels of a tree, at most.  A
# query visits a share of all leaves, so larger tables get larger leaves: the
# leaves that it lists stay as many.
LEAF = 128
LEVELS = 9
# Vectors that the trees are fitted on, at most, and the sample that a split needs.
SAMPLE = 20_000
SPLIT = 32
# Vectors of one leaf that are compared in one piece.
BLOCK = 1024
# Queries whose leaves are listed at once.
LISTED = 256
SEED = 7


class Forest:
    """Directions and cuts of all trees, for vectors of unit length."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, seed: int = SEED):
        rnd = np.random.default_rng(seed)
        depth = min(depth, sample.shape[1])
        self.depth, self.trees = depth, trees
        self.fitted = min(depth, max(0, int(np.log2(max(1, len(sample)) / SPLIT))))
        self.directions = np.zeros((trees, 0, sample.shape[1]), np.float32)
        if depth:
            # Directions at right angles, so that distances to a tree's cuts add up.
            wide = rnd.standard_normal((trees, sample.shape[1], sample.shape[1]))
            self.directions = np.linalg.qr(wide)[0][:, :depth].astype(np.float32)
        self.cuts = np.zeros((trees, 1 << self.fitted), np.float32)
        self.means = np.zeros((trees, 1 << self.fitted, depth), np.float32)
        for tree in range(trees):
            seen = sample @ self.directions[tree].T
            node = np.ones(len(sample), np.int64)
            for level in range(self.fitted):
                for own in range(1 << level, 2 << level):
                    here = seen[node == own, level]
                    self.cuts[tree, own] = np.median(here) if len(here) else 0
                node = node * 2 + (seen[:, level] > self.cuts[tree, node])
            for leaf in range(1 << self.fitted):
                here = seen[node == leaf + (1 << self.fitted)]
                self.means[tree, leaf] = here.mean(axis=0) if len(here) else 0

    def _cut(self, tree: int, level: int, node):
        """Where ``node`` of ``level`` splits."""
        if level < self.fitted:
            return self.cuts[tree, node]
        return self.means[tree, (node >> (level - self.fitted)) - (1 << self.fitted), level]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        out = np.ones((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            seen = vectors @ self.directions[tree].T
            for level in range(self.depth):
                node = out[:, tree]
                out[:, tree] = node * 2 + (seen[:, level] > self._cut(tree, level, node))
        return out

    def visits(self, visited: float) -> int:
        """Leaves that are a share ``visited`` of all."""
        return max(LEAST_VISITED, int(visited * (self.trees << self.depth)))

    def search(self, vector: np.ndarray, visited: float) -> list[tuple[int, int]]:
        """(tree, leaf) of the leaves nearest to one vector.  The queue is shared
        by all trees and ordered by the squared distance to a leaf's region."""
        seen = self.directions @ vector
        visits = self.visits(visited)
        queue = [(0.0, tree, 0, 1) for tree in range(self.trees)]
        found = []
        while queue and len(found) < visits:
            crossed, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                margin = float(seen[tree, level] - self._cut(tree, level, node))
                node = node * 2 + (margin > 0)
                level += 1
                heapq.heappush(queue, (crossed + margin * margin, tree, level, node ^ 1))
            found.append((tree, node))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_length(batch: pa.RecordBatch):
    """The rows of a batch, ``id, vector``, for each length of vectors."""
    lengths = pc.list_value_length(batch[1])
    for length in lengths.unique().to_pylist():
        yield length, batch.filter(pc.equal(lengths, length))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare(k: int):
    """Cosine of the queries of each row with the vectors of its block; those of
    the ``k`` nearest come out that reach the query's ``least`` score."""
    names = ["query", "near", "score"]

    def run(batches):
        for batch in batches:
            for queries, block in zip(batch[0], batch[1]):
                asked, members = (pa.array(side.values) for side in (queries, block))
                q, v = (_matrix(side.field(1)) for side in (asked, members))
                score = q @ v.T / np.outer(np.linalg.norm(q, axis=1), np.linalg.norm(v, axis=1))
                # Equal scores at the edge all stay, for the id to decide.
                edge = -np.partition(-score, k - 1, axis=1)[:, k - 1] if len(v) > k else np.full(len(q), -2.0)
                edge = np.maximum(edge, asked.field(2).to_numpy())
                row, column = np.nonzero(score >= edge[:, None])
                yield pa.RecordBatch.from_arrays([asked.field(0).take(pa.array(row)), members.field(0).take(
                    pa.array(column)), pa.array(score[row, column])], names)

    return run


def _blocks(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """Gather ``id, vector`` and ``columns`` by tree and leaf, at most about ``BLOCK`` at a time."""
    leaf = ["tree", "leaf"]
    crowded = rows.groupBy(leaf).count().where(F.col("count") > BLOCK)
    piece = F.pmod(F.xxhash64("id"), F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)))
    return (rows.join(crowded, leaf, "left").groupBy(*leaf, piece.alias("piece"))
            .agg(F.collect_list(F.struct("id", "vector", *columns)).alias(name)).drop("piece"))


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with a finite vector that is not zero."""
    return vectors.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                         & F.exists("vector", lambda x: x != 0))


def _forests(index: DataFrame) -> dict[int, Forest]:
    """A forest for every length of vectors, fitted on a sample of them."""
    forests = {}
    for length, count in index.groupBy(F.size("vector")).count().collect():
        sample, depth = np.ones((1, length)), min(LEVELS, max(0, int(np.ceil(np.log2(count / LEAF)))))
        if depth:
            share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / count))
            taken = index.where(share & (F.size("vector") == length)).select("vector").collect()
            sample = np.array([r.vector for r in taken] or sample)
        forests[length] = Forest(_unit(sample), depth)
    return forests


def nearest(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            visited: float = VISITED) -> DataFrame:
    """The ``k`` nearest rows by cosine for every row that ``is_query`` (a
    column of ``vectors``) selects, other than itself.

    Returns ``query_id, rank, vec_id, score``, nearest first and ties in id
    order.  Vectors that are null, zero, or hold a null or non-finite component
    take no part.  Only vectors of one length are compared.  Equal vectors are
    indexed once and keep their ids.  The trees are fitted on about ``SAMPLE``
    vectors of each length, and all vectors are indexed.  An empty table gives an empty result; other columns
    are ignored.
    """
    spark = begin(vectors.sparkSession)
    rows = _usable(vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("asks"),
                                  F.col(vector_col).cast("array<double>").alias("vector")))
    rows = land(rows.select("*", F.xxhash64("vector").alias("v1"), F.hash("vector").alias("v2")), "neighbours")
    copy = F.row_number().over(Window.partitionBy("v1", "v2").orderBy("id"))
    # A query passes over itself, so one id more than asked for is enough.
    index = land(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy("v1", "v2").agg(
        F.min("id").alias("id"), F.array_sort(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector")),
        "neighbours")
    forests = spark.sparkContext.broadcast(_forests(index))

    # The trees of all forests are numbered through, so a leaf holds vectors of one length.
    def placed(batches):
        for batch in batches:
            for length, own in _by_length(batch):
                leaves = forests.value[length].leaves(_unit(_matrix(own[1])))
                for tree in range(TREES):
                    yield pa.RecordBatch.from_arrays([own[0], own[1], pa.array(np.full(len(leaves), length * TREES + tree)),
                                                      pa.array(leaves[:, tree])], ["id", "vector", "tree", "leaf"])

    def searched(batches):
        for batch in batches:
            for length, own in _by_length(batch):
                for part in (own.slice(start, LISTED) for start in range(0, len(own), LISTED)):
                    found = [(i, length * TREES + tree, leaf, visit) for i, vector in enumerate(_unit(_matrix(part[1])))
                             for visit, (tree, leaf) in enumerate(forests.value[length].search(vector, visited))]
                    row, *place = (pa.array(c, pa.int64()) for c in zip(*found))
                    yield pa.RecordBatch.from_arrays([part[0].take(row), *place], ["id", "tree", "leaf", "visit"])

    keys = ["v1", "v2"]
    queries = rows.where("asks").select(F.col("id").alias("query_id"), *keys).join(
        index.select(*keys, F.col("id").alias("query")), keys).select("query_id", "query")
    asked = land(index.join(queries.select(F.col("query").alias("id")).distinct(), "id", "left_semi").select("id", "vector"),
                 "neighbours")
    blocks = land(_blocks(index.select("id", "vector").mapInArrow(placed, "id long, vector array<double>, tree long, leaf long"), "members"), "neighbours")
    visits = land(asked.mapInArrow(searched, "id long, tree long, leaf long, visit long"), "neighbours")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "near")
    near = spark.createDataFrame([], "query long, near long, score double, place int")
    first, stop = 0, LEAST_VISITED
    while first < max((f.visits(visited) for f in forests.value.values()), default=0):
        # Who has found k + 1 wants no worse ones.
        reached = near.where(F.col("place") == k + 1).select(F.col("query").alias("id"), F.col("score").alias("least"))
        now = visits.where(F.col("visit").between(first, stop - 1)).join(
            asked.join(reached, "id", "left").fillna(-2.0, "least"), "id")
        pairs = (_blocks(now, "queries", "least").join(blocks, ["tree", "leaf"]).select("queries", "members")
                 .mapInArrow(_compare(k + 1), "query long, near long, score double").union(near.drop("place"))
                 .groupBy("query", "near").agg(F.max("score").alias("score")))
        near = land(pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1), "neighbours")
        first, stop = stop, stop + GROWTH * (stop - first)
    near = (near
            .join(index.select(F.col("id").alias("near"), "ids"), "near"))
    ranked = (queries.join(near, "query").select("query_id", "score", F.explode("ids").alias("vec_id"))
              .where("vec_id != query_id").withColumn("rank", F.row_number().over(
                  Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
