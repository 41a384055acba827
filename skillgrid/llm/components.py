"""Connected components of a graph given as links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.session import materialize


def _to_least_neighbour(links: DataFrame, both_ways: bool) -> DataFrame:
    """Replace each node's links by links to the least of its neighbours.

    ``links`` holds (high, low) with high > low.  With ``both_ways`` a node
    hands its larger neighbours over to the least node it knows; without, its
    smaller neighbours and itself.  Both keep the components as they are.
    """
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if both_ways:
        ends = ends.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = ends.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
    moved = ends.join(least, "node")
    if both_ways:
        moved = moved.filter("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("near").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.filter("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its least node.

    ``links`` has two long columns; nulls and links of a node to itself are
    ignored.  Rounds go on until no link changes, which takes about the
    logarithm of the longest path.  Each round is written to the checkpoint
    folder, so a lost executor costs one round at most.
    """
    a, b = map(F.col, links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter(a != b).distinct()
    before = None
    while True:
        links = materialize(links, "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            least = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(least)
        before = state
        links = _to_least_neighbour(_to_least_neighbour(links, both_ways=True), both_ways=False)
