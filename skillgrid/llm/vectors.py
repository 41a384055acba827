"""What the vector searches share: usable points, shards, query blocks and the final ranking."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column, zero: bool) -> Column:
    """True for non-empty vectors of finite components; zero vectors only if ``zero``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    some = F.exists(vector, lambda x: x != 0)
    return F.coalesce(finite & (F.size(vector) > 0) & (F.lit(zero) | some), F.lit(False))


def distinct_points(vectors: DataFrame, ids_kept: int) -> DataFrame:
    """One row (vector, ids) per distinct vector with its ``ids_kept`` smallest ids.

    More ids of one vector can't be among the nearest, as ties go to smaller
    ids.  The limit already applies before the shuffle, so a vector that
    very many rows share stays small.
    """
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    return (
        vectors.distinct()
        .withColumn("place", F.row_number().over(by_id))
        .filter(F.col("place") <= ids_kept)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )


def search_shards(
    points: DataFrame,
    queries: DataFrame,
    shards: int,
    query_rows: int,
    search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str = FOUND,
) -> DataFrame:
    """Run ``search(shard's points, block's queries)`` for every shard and every block of queries.

    Blocks hold about ``query_rows`` queries, so a task never holds more than
    one shard and one block.
    """
    blocks = max(1, -(-queries.count() // query_rows))
    each = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = points.select("*", each(blocks, "block")).groupBy("shard", "block")
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block")
    right = queries.select("*", block).select("*", each(shards, "shard")).groupBy("shard", "block")
    return left.cogroup(right).applyInPandas(search, schema)


def search_home(
    points: DataFrame,
    queries: DataFrame,
    query_rows: int,
    search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str = FOUND,
) -> DataFrame:
    """Run ``search(shard's points, block's queries)`` for each query's own ``shard`` alone.

    A shard with many queries, as when many rows share one vector, is searched
    in blocks of about ``query_rows`` queries.
    """
    blocks = queries.groupBy("shard").agg(F.ceil(F.count("*") / query_rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("query_id"), F.col("blocks")).cast("int")
    right = queries.join(F.broadcast(blocks), "shard").withColumn("block", block).drop("blocks")
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = points.join(F.broadcast(blocks), "shard").withColumn("block", each).drop("blocks")
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(search, schema)


def matrix(vectors: pd.Series) -> np.ndarray:
    """Rows as doubles; shorter vectors are padded with zeros, which changes no inner product."""
    width = max(map(len, vectors), default=0)
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.zeros((0, 0))
    return np.stack([np.pad(np.asarray(v, np.float64), (0, width - len(v))) for v in vectors])


def pair_up(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pad two matrices to the same width."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, ranked from 1; ties go to the smaller id."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = once.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
