"""Exact search for the largest inner products with M-trees.

Vectors get one more component that gives all of them the same length.  Then
the largest inner product is the smallest distance, and a metric tree can find
it: each node holds a page of entries with their distances to the node's pivot
and, for entries that are nodes themselves, a covering radius.  A search visits
nodes by their lower bound.  The stored distances and the triangle inequality
rule out most entries before any distance to them is computed.

The table is cut into shards of bounded size with one tree each.  Every query
meets every shard, and the best answers of all shards are merged.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from adspend.sources.tables import read_table


class Node:
    """A page: either vectors (``rows``) or child nodes, each with its distance to this node's pivot."""

    def __init__(self, pivot: np.ndarray, to_pivot: np.ndarray, rows: np.ndarray | None = None, children: list | None = None):
        self.pivot, self.to_pivot, self.rows, self.children = pivot, to_pivot, rows, children
        if children is None:
            self.radius = float(to_pivot.max())
        else:
            self.radii = np.array([c.radius for c in children])
            self.pivots = np.stack([c.pivot for c in children])
            self.radius = float((to_pivot + self.radii).max())


class MetricTree:
    """An M-tree over the rows of ``vectors``, for exact inner products with integer components."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page: int = 256, seed: int = 0):
        self.ids, self.vectors, self.page = ids, vectors, page
        squares = (vectors ** 2).sum(1)
        self.square = float(squares.max())
        self.points = np.column_stack([vectors, np.sqrt(self.square - squares)])
        self.slack = 1e-6 * (1 + self.square ** 0.5)  # for rounding in distances
        self.random = np.random.default_rng(seed)
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> Node:
        points = self.points[rows]
        pivot = points[self.random.integers(len(rows))]
        if len(rows) <= self.page:
            return Node(pivot, np.linalg.norm(points - pivot, axis=1), rows)
        count = min(self.page, -(-len(rows) // (self.page // 2)))
        centres = points[self.random.choice(len(rows), count, replace=False)]
        nearest = np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, 1)
        groups = [rows[nearest == k] for k in range(count)]
        if max(map(len, groups)) > 0.9 * len(rows):  # copies can't be told apart: deal them out
            groups = np.array_split(rows, count)
        children = [self._build(g) for g in groups if len(g)]
        to_pivot = np.array([np.linalg.norm(c.pivot - pivot) for c in children])
        return Node(pivot, to_pivot, children=children)

    def search(self, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) for a query, without the row whose id is ``own``; ties go to smaller ids."""
        point, base = np.append(query, 0.0), float(query @ query) + self.square
        best: list[tuple[int, int]] = []  # heap of (score, -id), the worst first
        limit, turn = np.inf, itertools.count()
        queue = [(0.0, next(turn), self.root, float(np.linalg.norm(point - self.root.pivot)))]
        while queue:
            bound, _, node, distance = heapq.heappop(queue)
            if bound > limit:
                break
            near = np.abs(distance - node.to_pivot)  # no entry's pivot is closer than this
            if node.children is not None:
                near_by = np.flatnonzero(near - node.radii <= limit)
                to_child = np.linalg.norm(node.pivots[near_by] - point, axis=1)
                bounds = to_child - node.radii[near_by] - self.slack
                for bound, c, apart in zip(bounds.tolist(), near_by.tolist(), to_child.tolist()):
                    if bound <= limit:
                        heapq.heappush(queue, (bound, next(turn), node.children[c], apart))
                continue
            rows = node.rows[near <= limit]
            scores = self.vectors[rows] @ query
            if len(rows) > k + 1:  # only a page's own best can be among the best of all, one of them the query's row
                least = np.partition(scores, -k - 1)[-k - 1]
                least = max(least, best[0][0]) if len(best) == k else least
                rows, scores = rows[scores >= least], scores[scores >= least]
            for score, row in zip(scores.tolist(), self.ids[rows].tolist()):
                if row != own:
                    entry = int(score), -row
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
            if len(best) == k:
                limit = max(0.0, base - 2 * best[0][0]) ** 0.5 + self.slack
        return [(score, -row) for score, row in best]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 10_000) -> DataFrame:
    """The ``k`` highest inner products of each of ``queries`` with the other rows of ``vectors``.

    Both have vec_id and ``vector``, an array of whole numbers as doubles.
    Returns query_id, rank, vec_id and score, ties to the smaller vec_id.  Rows
    with a null id or an empty vector take no part, and vectors are compared
    with those of their own length only.
    """
    usable = "vec_id is not null and size(vector) > 0"
    vectors, queries = vectors.where(usable), queries.where(usable)
    shards = max(1, -(-vectors.count() // shard_rows))
    rows = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("bigint").alias("shard"), F.lit(0).alias("asks"), "vec_id", "vector")
    asked = queries.select(F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"),
                           F.lit(1).alias("asks"), "vec_id", "vector")
    place = [F.col("shard"), F.size("vector")]
    dealt = rows.unionByName(asked).repartition(shards, *place).sortWithinPartitions(*place, "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tree, at = [], None, None  # a shard's vectors come before its queries
        for batch in batches:
            size = np.diff(batch.column("vector").offsets.to_numpy())
            shard, asks, ids = (batch.column(c).to_numpy() for c in ("shard", "asks", "vec_id"))
            cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(asks) != 0) | (np.diff(size) != 0)) + 1
            out = []
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
                if a == b:
                    continue
                part = np.array(batch.column("vector").slice(a, b - a).flatten()).reshape(b - a, size[a])
                if at != (shard[a], size[a]):
                    held, tree, at = [], None, (shard[a], size[a])
                if not asks[a]:
                    held.append((ids[a:b], part))
                elif held:
                    tree = tree or MetricTree(*(np.concatenate(x) for x in zip(*held)))
                    for own, query in zip(ids[a:b].tolist(), part):
                        out += [(own, row, score) for score, row in tree.search(own, query, k)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (dealt.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five closest embeddings of every fiftieth one, by inner product of components in steps of 1/256."""
    table = read_table(spark, tables_dir, "embeddings").where(
        "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors = table.select("vec_id", F.expr("transform(embedding, x -> cast(floor(256 * cast(x as double)) as double))").alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
