"""Sets of skills that postings of a role ask for together."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions import numeric as N
from skillgrid.plans.marts import active_postings, skill_sets
from skillgrid.session import materialize
from skillgrid.sources.warehouse import Warehouse


def common_sets(postings: DataFrame, min_share: float) -> DataFrame:
    """``items`` and ``freq`` of every skill set that at least ``min_share`` of the postings hold."""
    # Just below the share, as the product with the row count may round up; callers compare exactly.
    miner = FPGrowth(itemsCol="skills", minSupport=min_share * (1 - 1e-9))
    return miner.fit(postings).freqItemsets


def skill_bundles(wh: Warehouse, min_share: float = 0.05) -> DataFrame:
    """One row per role and set of two or more skills held by at least ``min_share`` of its active postings.

    A set is left out if a larger one is held by the same postings.  ``lift``
    compares its share with what independent skills would give.  Sets are mined
    role by role, each over the whole cluster.
    """
    spark = wh.vacancies.sparkSession
    none = F.array().cast("array<string>")
    postings = materialize(
        active_postings(wh)
        .join(skill_sets(wh), F.col("id") == F.col("vacancy_id"), "left")
        .select("role_code", F.coalesce("skills", none).alias("skills")),
        "skills-of-postings",
    )
    totals = postings.groupBy("role_code").agg(F.count(F.lit(1)).alias("total"))
    mined = [
        common_sets(postings.filter(F.col("role_code") == role), min_share).select(
            F.lit(role).alias("role_code"), F.lit(total).alias("total"), F.array_sort("items").alias("items"), F.col("freq").alias("postings")
        )
        for role, total in totals.filter("role_code is not null").collect()
    ]
    nothing = spark.createDataFrame([], "role_code string, total bigint, items array<string>, postings bigint")
    sets = materialize(reduce(DataFrame.unionByName, mined, nothing), "skill-sets")
    sets = sets.filter(F.col("postings") >= F.lit(Decimal(str(min_share))) * F.col("total"))

    # A larger set with the same postings shows in the sets that have one skill less.
    covered = sets.select(
        "role_code", "postings", F.explode(F.transform("items", lambda s: F.array_remove("items", s))).alias("items")
    )
    singles = sets.filter(F.size("items") == 1).groupBy("role_code").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("items")[0], F.col("postings") / F.col("total")))).alias("alone")
    )
    by_chance = F.aggregate("items", F.lit(1.0), lambda product, s: product * F.col("alone")[s])
    return (
        sets.filter(F.size("items") > 1)
        .join(covered, ["role_code", "items", "postings"], "left_anti")
        .join(singles, "role_code")
        .select(
            "role_code",
            F.array_join("items", "|").alias("skills"),
            "postings",
            N.share("postings", "total").alias("share"),
            (F.col("postings") / F.col("total") / by_chance).alias("lift"),
        )
    )
