"""Approximate nearest neighbours by inner product, on a pruned directed graph per shard.

Vectors are dealt to shards by length and hash.  In each shard, vectors join a graph in
growing batches: a greedy search proposes neighbours for each, and pruning
keeps those that no kept neighbour already stands close to, with some slack,
so that edges point in different directions and long ones survive.  A query
walks every shard's graph with a beam of the best vectors seen so far.

Inner products become distances by one more component, which brings all
vectors of the shard to the same length.  Beside a far longer vector, the
distances among the others would vanish in rounding, so a shard only holds
vectors of similar length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.llm.vectors import distinct_points, matrix, nearest, pair_up, search_shards, usable
from skillgrid.session import materialize

EDGES = 32
SLACK = 1.2
EXPANDED_AT_ONCE = 4
BATCH = 512


def _beam_search(points: np.ndarray, edges: np.ndarray, start: int, targets: np.ndarray, beam: int) -> np.ndarray:
    """For each target the numbers of the nearest points met, nearest first; -1 fills short rows.

    All targets walk at once: each step expands the best points of every beam
    that are not expanded yet, until no beam has any.
    """
    rows = np.arange(len(targets))
    norms = (points**2).sum(1)
    ids = np.full((len(targets), beam), -1)
    away = np.full((len(targets), beam), np.inf, np.float32)
    todo = np.zeros((len(targets), beam), bool)
    ids[:, 0], todo[:, 0] = start, True
    away[:, 0] = norms[start] - 2 * targets @ points[start]
    seen = np.zeros((len(targets), len(points) + 1), bool)  # the last column stands for missing edges
    seen[:, start] = seen[:, -1] = True
    active = rows
    while len(active):
        order = np.argsort(~todo[active], axis=1, kind="stable")[:, :EXPANDED_AT_ONCE]
        line = active[:, None]
        chosen = np.where(todo[line, order], ids[line, order], -1)
        todo[line, order] = False
        near = np.where(chosen[..., None] >= 0, edges[chosen], -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[line, near]] = -1
        seen[line, near] = True
        fresh = norms[near] - 2 * np.matmul(points[near], targets[active][:, :, None])[..., 0]
        fresh[near < 0] = np.inf
        all_away = np.hstack([away[active], fresh])
        best = np.argpartition(all_away, beam - 1, axis=1)[:, :beam]
        best = np.take_along_axis(best, np.argsort(np.take_along_axis(all_away, best, 1), axis=1), 1)
        away[active] = np.take_along_axis(all_away, best, 1)
        ids[active] = np.take_along_axis(np.hstack([ids[active], near]), best, 1)
        todo[active] = np.take_along_axis(np.hstack([todo[active], near >= 0]), best, 1)
        active = active[todo[active].any(axis=1)]
    return ids


def _prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``EDGES`` diverse neighbours for each of the points ``own``, from rows of candidates (-1: none).

    The nearest candidate is kept and strikes out those that are nearer to it
    than to the point, by the factor ``SLACK``; then the next, and so on.
    """
    at = points[candidates]
    norms = (at**2).sum(2)
    to_own = np.maximum(norms + (points[own] ** 2).sum(1)[:, None] - 2 * np.einsum("bcd,bd->bc", at, points[own]), 0)
    between = norms[:, :, None] + norms[:, None, :] - 2 * np.matmul(at, at.transpose(0, 2, 1))
    struck = (candidates < 0) | (candidates == own[:, None])
    kept = np.full((len(own), EDGES), -1)
    rows = np.arange(len(own))
    for place in range(EDGES):
        left = np.where(struck, np.inf, to_own)
        pick = left.argmin(1)
        some = np.isfinite(left[rows, pick])
        if not some.any():
            break
        kept[some, place] = candidates[rows, pick][some]
        struck |= SLACK**2 * between[rows, pick] <= to_own
        struck[rows, pick] = True
    return kept


def build_graph(points: np.ndarray, beam: int) -> tuple[np.ndarray, int]:
    """The neighbours of every point (-1 fills short rows) and the point where searches start."""
    count = len(points)
    edges = np.full((count + 1, EDGES), -1)  # the last row belongs to missing points
    start = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    order = np.random.default_rng(count).permutation(count)
    order = np.r_[start, order[order != start]]
    done = 1
    while done < count:
        batch = order[done : done + min(BATCH, done)]
        done += len(batch)
        edges[batch] = _prune(points, batch, _beam_search(points, edges, start, points[batch], beam))
        sources, targets = np.repeat(batch, EDGES), edges[batch].ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        by_target = np.argsort(targets, kind="stable")
        sources, targets = sources[by_target], targets[by_target]
        changed, first, sizes = np.unique(targets, return_index=True, return_counts=True)
        place = np.arange(len(targets)) - np.repeat(first, sizes)
        row = np.repeat(np.arange(len(changed)), sizes)
        for begin in range(0, sizes.max(), 2 * EDGES):  # a point that many others chose weighs them in several turns
            fits = (place >= begin) & (place < begin + 2 * EDGES)
            incoming = np.full((len(changed), min(sizes.max() - begin, 2 * EDGES)), -1)
            incoming[row[fits], place[fits] - begin] = sources[fits]
            some = sizes > begin
            own, both = changed[some], np.sort(np.hstack([edges[changed], incoming])[some], axis=1)[:, ::-1]
            roomy = (both >= 0).sum(1) <= EDGES
            edges[own[roomy]] = both[roomy, :EDGES]
            if not roomy.all():
                edges[own[~roomy]] = _prune(points, own[~roomy], both[~roomy])
    return edges, start


def _level(vectors: np.ndarray) -> np.ndarray:
    """Scale to at most unit length and add the component that makes every length one."""
    squares = (vectors**2).sum(1)
    top = max(squares.max(), 1e-300)
    return np.column_stack([vectors / np.sqrt(top), np.sqrt(np.maximum(1 - squares / top, 0))]).astype(np.float32)


def _length_band(vector: Column) -> Column:
    """A number that vectors share only if none is over 16 times longer than another; unit vectors are mid-band."""
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.coalesce(F.floor(F.log2(squares) / 8 + 0.5), F.lit(-1000)).cast("int")


def _with_graph(shard: pd.DataFrame, beam: int) -> pd.DataFrame:
    edges, start = build_graph(_level(matrix(shard["vector"])), beam)
    return shard.assign(number=range(len(shard)), edges=list(edges[:-1].astype(np.int32)), start=start)


def _search(shard: pd.DataFrame, queries: pd.DataFrame, k: int, beam: int) -> pd.DataFrame:
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    if shard.empty or queries.empty:
        return empty
    shard = shard.sort_values("number")
    vectors, wanted = pair_up(matrix(shard["vector"]), matrix(queries["vector"]))
    edges = np.vstack([np.stack(shard["edges"].to_numpy()), np.full((1, EDGES), -1)])
    points = _level(vectors)
    ids, found = shard["ids"].tolist(), []
    for at in range(0, len(wanted), BATCH):
        some = wanted[at : at + BATCH]
        length = np.maximum(np.sqrt((some**2).sum(1, keepdims=True)), 1e-300)
        targets = np.pad(some / length, ((0, 0), (0, 1))).astype(np.float32)
        near = _beam_search(points, edges, int(shard["start"].iloc[0]), targets, beam)
        scores = np.einsum("qbd,qd->qb", vectors[near], some)
        scores[near < 0] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")
        for query, row, score, order in zip(queries["query_id"].iloc[at : at + BATCH], near, scores, best):
            own, last = [], -np.inf
            for place in order:
                # Equal scores beyond the k-th stay in, as the smaller ids win.
                if row[place] < 0 or (len(own) >= k and score[place] < last):
                    break
                own += [(query, i, score[place]) for i in ids[row[place]] if i != query]
                last = score[place]
            found += own
    return pd.DataFrame(found, columns=list(empty.columns)) if found else empty


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, k: int = 20, shard_rows: int = 8_192, beam: int = 128, build_beam: int = 64
) -> DataFrame:
    """For every query row the ``k`` nearest other rows found: query_id, rank, vec_id, score.

    ``embeddings`` has (vec_id, embedding) and may have more columns, which
    are ignored.  The score is the inner product in double precision, ties go
    to the smaller id.  Vectors that are null, empty, zero or hold null or
    non-finite components take no part, nor do rows without an id.  Repeated
    rows count once.
    """
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("vector"), zero=False))
    points = materialize(distinct_points(rows, k + 1).withColumn("band", _length_band(F.col("vector"))), "points")
    shards, dealt = 0, []
    for band, count in points.groupBy("band").count().sort("band").collect():
        own = -(-count // shard_rows)
        dealt.append(F.when(F.col("band") == band, F.pmod(F.xxhash64("vector"), F.lit(own)) + shards))
        shards += own
    with_shard = points.select("vector", "ids", F.coalesce(*dealt, F.lit(0)).cast("int").alias("shard"))
    schema = f"{with_shard.schema.simpleString()[7:-1]}, number:int, edges:array<int>, start:int"
    graph = with_shard.groupBy("shard").applyInPandas(lambda shard: _with_graph(shard, build_beam), schema)
    queries = rows.filter(is_query).select(F.col("vec_id").alias("query_id"), "vector").distinct()
    search: Callable = lambda shard, block: _search(shard, block, k, beam)
    return nearest(search_shards(materialize(graph, "graph"), queries, max(1, shards), 8 * BATCH, search), k)
