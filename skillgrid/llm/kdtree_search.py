"""Exact search for the largest integer inner products with a k-d tree per shard.

Each shard's vectors are split at the median of their widest component until
a leaf is small, and every node keeps the tight box around its vectors.  No
vector in a box can score higher with a query than the best corner of the
box.  So a query visits boxes in the order of that bound and stops once the
bound falls below its k-th best score.  Queries first search one shard each;
the k-th score found there goes with them to all other shards.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.llm.vectors import distinct_points, matrix, nearest, pair_up, search_home, search_shards, usable
from skillgrid.session import materialize

LEAF_ROWS = 256
QUERY_ROWS = 4096
EXACT = 2.0**53  # doubles hold all integers up to here
LARGEST = 2**63 - 1
FOUND = "query_id long, vec_id long, score long"


@dataclass
class KdTree:
    vectors: np.ndarray
    low: list[np.ndarray] = field(default_factory=list)
    high: list[np.ndarray] = field(default_factory=list)
    children: list[tuple[int, int] | None] = field(default_factory=list)
    rows: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        waiting = [(np.arange(len(self.vectors)), None)]
        while waiting:
            rows, parent = waiting.pop()
            here, node = self.vectors[rows], len(self.rows)
            self.low.append(here.min(0))
            self.high.append(here.max(0))
            self.children.append(None)
            self.rows.append(rows)
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), node)
            widest = int((self.high[node] - self.low[node]).argmax())
            if len(rows) > LEAF_ROWS and self.high[node][widest] > self.low[node][widest]:
                order = np.argpartition(here[:, widest], len(rows) // 2)
                waiting += [(rows[order[: len(rows) // 2]], node), (rows[order[len(rows) // 2 :]], node)]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node the highest score a vector in the node's box can have."""
        low, high = np.stack(self.low), np.stack(self.high)
        size = np.abs(queries) @ np.maximum(np.abs(low), np.abs(high)).T
        bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        return bound + np.where(size < EXACT, 0, 1e-9 * size)  # sums of huge values may be rounded


def integer_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of integral doubles, held at the ends of the 64-bit range."""
    if len(query) * np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) < EXACT:
        return (vectors @ query).astype(np.int64)
    whole = [int(x) for x in query]
    sums = [sum(int(a) * b for a, b in zip(row, whole)) for row in vectors]
    return np.array([max(-LARGEST - 1, min(LARGEST, s)) for s in sums], np.int64)


def _search(shard: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of a shard for each query, without those below the score that it brings along."""
    found = []
    if len(shard) and len(queries):
        vectors, wanted = pair_up(*(np.floor(256 * matrix(x["vector"])) for x in (shard, queries)))
        tree, ids = KdTree(vectors), shard["ids"].tolist()
        first = np.array([i[0] for i in ids])
        second = np.array([i[1] if len(i) > 1 else -1 for i in ids])
        single = np.array([len(i) == 1 for i in ids])
        bounds = tree.bounds(wanted)
        for query, vector, bound, floor in zip(queries["query_id"], wanted, bounds.tolist(), queries["floor"]):
            floor = -LARGEST - 1 if pd.isna(floor) else int(floor)
            best = np.empty((0, 3), np.int64)  # score, smallest other id, row
            boxes = [(-bound[0], 0)]
            while boxes and -boxes[0][0] >= floor:
                node = heapq.heappop(boxes)[1]
                if tree.children[node]:
                    for child in tree.children[node]:
                        if bound[child] >= floor:
                            heapq.heappush(boxes, (-bound[child], child))
                    continue
                rows = tree.rows[node]
                scores = integer_products(vectors[rows], vector)
                good = (scores >= floor) & ~(single[rows] & (first[rows] == query))
                if good.any():
                    rows = rows[good]
                    other = np.where(first[rows] == query, second[rows], first[rows])
                    best = np.vstack([best, np.column_stack([scores[good], other, rows])])
                    best = best[np.lexsort((best[:, 1], -best[:, 0]))[:k]]
                    if len(best) == k:
                        floor = max(floor, int(best[-1, 0]))
            found += [(query, i, score) for score, _, row in best.tolist() for i in ids[row] if i != query]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")


def top_products(embeddings: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 8_192) -> DataFrame:
    """For every query row the ``k`` highest-scoring other rows: query_id, rank, vec_id, score.

    Components are turned into ``floor(256 * x)`` first; the score is the
    exact integer inner product, ties go to the smaller id, and scores beyond
    the 64-bit range stay at its end.  ``embeddings`` has (vec_id, embedding);
    more columns are ignored.  Vectors that are null, empty or hold null or
    non-finite components take no part, nor do rows without an id.  Repeated
    rows count once.
    """
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("vector"), zero=True))
    points = materialize(distinct_points(rows, k + 1), "points")
    shards = max(1, -(-points.count() // shard_rows))
    home = lambda column: F.pmod(F.xxhash64(column), F.lit(shards)).cast("int")
    dealt = points.select("vector", "ids", home("vector").alias("shard"))
    queries = rows.filter(is_query).select(F.col("vec_id").alias("query_id"), "vector").distinct()

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return _search(shard, block, k)

    # A query's first shard is the one that its own vector lies in.
    at_home = queries.select("*", home("vector").alias("shard"), F.lit(None).cast("long").alias("floor"))
    found = materialize(search_home(dealt, at_home, QUERY_ROWS, search, FOUND), "near-home")
    if shards > 1:
        floors = nearest(found, k).filter(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
        everywhere = search_shards(dealt, queries.join(floors, "query_id", "left"), shards, QUERY_ROWS, search, FOUND)
        found = found.unionByName(everywhere)
    return nearest(found, k)
