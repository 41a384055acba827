"""Mixing sources to target weights over a tree such as domain, language and source.

Every node of the tree has a weight among its siblings.  The token budget
flows from the root to the leaves by these weights.  A leaf that cannot use
its share, even read ``max_epochs`` times, leaves the rest to its siblings;
only what a whole subtree cannot use goes to the siblings of its parent.

A leaf then takes its documents in a seeded random order, epoch after epoch,
until its budget is used up: whole epochs first, then the beginning of one
more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skillgrid.session import materialize

SLICES = 4096


def _split_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Share each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    With children ordered by capacity per weight, the first ones are filled
    to the brim; the others share what is left in proportion to their
    weights.  One pass over the order finds where the change is.
    """
    order = Window.partitionBy(*parent).orderBy("fills_at", *[c for c in nodes.columns if c.startswith("level_")])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    usable = F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0)
    return (
        nodes.withColumn("capacity", usable)
        .withColumn("fills_at", F.coalesce(F.try_divide("capacity", "weight"), F.lit(0.0)))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
        .withColumn("per_weight", F.coalesce(F.try_divide("left", F.sum("weight").over(rest)), F.lit(0.0)))
        # Once one child is not filled, no later one is; the rate found there, the largest, holds for all of them.
        .withColumn("filled", F.col("fills_at") <= F.col("per_weight"))
        .withColumn("rate", F.max(F.when(~F.col("filled"), F.col("per_weight"))).over(Window.partitionBy(*parent)))
        .withColumn("budget", F.when(F.col("filled"), F.col("capacity")).otherwise(F.col("weight") * F.col("rate")))
        .drop("fills_at", "left", "per_weight", "filled", "rate")
    )


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: list[DataFrame], total_tokens: float, max_epochs: float
) -> DataFrame:
    """The token budget of every leaf.

    ``leaves`` has the level columns and ``tokens``, one row per leaf.
    ``weights`` has one table per level with the level columns down to it and
    ``weight``; nodes it does not name weigh 1, null and negative weights
    count as 0.  A null name is a node like any other.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    tree = leaves.select(*(F.col(c).alias(n) for c, n in zip(levels, names)), F.col("tokens").cast("double"))

    def weighted(nodes: DataFrame, depth: int) -> DataFrame:
        given = weights[depth - 1].select(
            *(F.col(c).alias(f"named_{i}") for i, c in enumerate(levels[:depth])),
            F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double").alias("given"),
        )
        same = [F.col(f"level_{i}").eqNullSafe(F.col(f"named_{i}")) for i in range(depth)]
        return nodes.join(given, same, "left").select(*nodes.columns, F.coalesce("given", F.lit(1.0)).alias("weight"))

    # What a node of weight 0 holds is no capacity of the nodes above it either.
    for depth in range(1, len(levels) + 1):
        usable = F.when(F.col("weight") > 0, F.col("tokens")).otherwise(0.0).alias("tokens")
        tree = weighted(tree, depth).select(*names, usable)
    budgets = None
    for depth in range(1, len(levels) + 1):
        here, parent = names[:depth], names[: depth - 1]
        nodes = weighted(tree.groupBy(*here).agg((F.sum("tokens") * max_epochs).alias("capacity")), depth)
        if parent:
            above = budgets.select(*(F.col(c).alias(f"above_{c}") for c in parent), "budget")
            nodes = nodes.join(above, [F.col(c).eqNullSafe(F.col(f"above_{c}")) for c in parent])
            nodes = nodes.select(*here, "capacity", "weight", "budget")
        else:
            nodes = nodes.withColumn("budget", F.lit(float(total_tokens)))
        budgets = _split_budget(nodes, parent or [F.lit(0)]).select(*here, "budget")
    return budgets.select(*(F.col(n).alias(c) for n, c in zip(names, levels)), "budget")


def leaf_plans(
    documents: DataFrame, levels: list[str], weights: list[DataFrame], share_of_tokens: float, max_epochs: float
) -> DataFrame:
    """For every leaf its tokens, budget, whole ``epochs``, and the ``cutoff`` in the order of the last epoch.

    ``documents`` has the level columns, ``order_key`` (a uniform hash) and
    ``tokens``.  The order is first cut into slices of equal width, of which
    only the one where the budget ends is looked at row by row, so no leaf's
    documents ever meet in one task.
    """
    slice_of = F.shiftright(F.col("order_key"), 52) + SLICES // 2  # the top 12 bits
    slices = documents.groupBy(*levels, slice_of.alias("slice")).agg(F.sum("tokens").alias("tokens"))
    leaves = slices.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg((F.coalesce(F.sum("tokens"), F.lit(0)) * share_of_tokens).alias("total")).first()["total"]
    plans = leaf_budgets(leaves, levels, weights, total, max_epochs).withColumnsRenamed({c: f"of_{c}" for c in levels})
    same_leaf = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in levels]
    plans = (
        leaves.join(plans, same_leaf)
        .select(*levels, F.col("tokens").alias("available"), "budget")
        .withColumn("epochs", F.floor(F.coalesce(F.try_divide("budget", "available"), F.lit(0.0)) + 1e-9))
        .withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("available"), F.lit(0.0)))
    )
    marked = plans.withColumnsRenamed({c: f"of_{c}" for c in levels})
    running = Window.partitionBy(*levels).orderBy("slice")
    last_slice = (
        slices.withColumn("upto", F.sum("tokens").over(running))
        .join(marked, same_leaf)
        .filter((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("tokens") <= F.col("rest")) & (F.col("tokens") > 0))
        .select(*(F.col(c).alias(f"of_{c}") for c in levels), F.col("slice").alias("of_slice"), (F.col("rest") - F.col("upto") + F.col("tokens")).alias("room"))
    )
    in_order = Window.partitionBy(*levels).orderBy("order_key")
    cutoffs = (
        documents.withColumn("slice", slice_of)
        .join(last_slice, [*same_leaf, F.col("slice") == F.col("of_slice")])
        .withColumn("upto", F.sum("tokens").over(in_order))
        # A document belongs to the prefix if more than half of it fits.
        .withColumn("fits", F.col("upto") - F.col("tokens") / 2 < F.col("room"))
        .groupBy(*(F.col(c).alias(f"of_{c}") for c in levels))
        .agg(
            F.max(F.when(F.col("fits"), F.col("order_key"))).alias("last_taken"),
            F.first("of_slice").alias("slice"),
        )
        # Without a document that fits, the prefix ends where the slice before ended; the first slice has none before.
        .withColumn("before", F.when(F.col("slice") > 0, F.shiftleft((F.col("slice") - SLICES // 2).cast("long"), 52) - 1))
        .select(*(f"of_{c}" for c in levels), F.coalesce("last_taken", "before").alias("cutoff"))
    )
    return plans.join(cutoffs, same_leaf, "left").select(*levels, "available", "budget", "epochs", "cutoff")


def mix_documents(
    documents: DataFrame,
    levels: dict[str, Column],
    weights: list[DataFrame],
    tokens: Column,
    share_of_tokens: float = 0.6,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """``documents`` with ``copies``: how often the mixture holds each document, 0 for those left out.

    A column of that name in ``documents`` is replaced.

    ``levels`` gives the tree's levels from the root down as expressions over
    the documents, ``tokens`` the length of one.  The budget is
    ``share_of_tokens`` of all tokens.  Every leaf's budget is met up to half
    a document.  Equal rows have equal places in the order, so repeated rows
    are taken together.  Documents without tokens never matter to a budget
    and follow their place in the order.
    """
    keyed = {f"mix_{name}": level for name, level in levels.items()}
    order_key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    narrow = documents.select(
        *(level.alias(name) for name, level in keyed.items()),
        order_key.alias("order_key"),
        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
    )
    narrow = materialize(narrow, "mixing-keys")
    renamed = [w.withColumnsRenamed({n: f"mix_{n}" for n in levels}) for w in weights]
    plans = leaf_plans(narrow, list(keyed), renamed, share_of_tokens, max_epochs).select(
        *(F.col(c).alias(f"plan_{c}") for c in keyed), F.struct("epochs", "cutoff").alias("mix_plan")
    )
    plans = materialize(plans, "mixing-plans")  # a small table, whose size the planner then knows
    same_leaf = [level.eqNullSafe(F.col(f"plan_{name}")) for name, level in keyed.items()]
    in_prefix = F.coalesce(order_key <= F.col("mix_plan.cutoff"), F.lit(False)).cast("int")
    return documents.join(plans, same_leaf, "left").select(
        *(documents[c] for c in documents.columns if c != "copies"), (F.col("mix_plan.epochs") + in_prefix).cast("int").alias("copies")
    )
