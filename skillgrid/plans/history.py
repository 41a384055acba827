"""Every version of each posting across crawls, with the time it was valid.

A *version* is a run of successive records that say the same.  One posting may
have been crawled millions of times, so no step needs all its records in one
task: they are sorted across the cluster by posting and arrival, compared with
the record before them (the last one of the partition before, where a partition
begins), and numbered by running counts per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.operators.merge import ARRIVAL, NATURAL_KEY
from skillgrid.session import materialize

# What makes two records of a posting differ.
STATE = [
    "role", "title", "company_name", "city", "country", "seniority_level", "employment_type", "work_format",
    "description_text", "published_at", "skills", "salary",
]


def _state() -> Column:
    """A digest of all attributes; nulls differ from empty texts, and times count to the microsecond."""
    parts = [F.unix_micros(c).alias(c) if c == "published_at" else F.col(c) for c in STATE]
    return F.sha2(F.to_json(F.struct(*parts)), 256)


def in_global_order(rows: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """The rows written in order, with ``part`` and ``place`` saying where each one stands.

    Ranges are cut by the whole order, so rows that share its first columns
    spread over several partitions.  Finding the ranges takes a pass of its own,
    so the rows are written first instead of being computed twice.
    """
    rows = materialize(rows, "records")
    dealt = rows.repartitionByRange(*[n for n in (partitions,) if n], *order).sortWithinPartitions(*order)
    # monotonically_increasing_id: the partition above bit 33, the row within it below.
    placed = dealt.withColumn("place", F.monotonically_increasing_id())
    return materialize(placed.withColumn("part", F.shiftright("place", 33)), "ordered-records")


def posting_history(postings: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per posting and version, from normalised postings.

    ``valid_to`` is when the next version began, null for the last one.
    ``records`` counts the records of a version, repeated ones included.
    """
    shown = {
        "title": F.col("title"),
        "role_code": F.col("role.code"),
        "seniority_level": F.col("seniority_level"),
        "salary_from": F.col("salary.salary_from"),
        "salary_to": F.col("salary.salary_to"),
    }
    records = in_global_order(
        postings.select(*NATURAL_KEY, *ARRIVAL, F.struct(*[c.alias(n) for n, c in shown.items()]).alias("shown"), _state().alias("state")),
        [*NATURAL_KEY, *ARRIVAL],
        partitions,
    )

    # The record before each one; one row per partition says how the partition before ended.
    whole = F.struct(*NATURAL_KEY, "state")
    ends = records.groupBy("part").agg(F.max_by(whole, "place").alias("end"))
    ends = ends.select("part", F.lag("end").over(Window.orderBy("part")).alias("end"))
    in_part = Window.partitionBy("part").orderBy("place")
    before = records.join(F.broadcast(ends), "part").withColumn("before", F.coalesce(F.lag(whole).over(in_part), "end"))
    starts = materialize(
        before.withColumn("starts", (~whole.eqNullSafe(F.col("before"))).cast("bigint")).withColumn(
            "run", F.sum("starts").over(in_part)
        ).drop("before", "end", "state"),
        "version-starts",
    )

    # Number the runs through all partitions.
    sizes = starts.groupBy("part").agg(F.sum("starts").alias("runs"))
    earlier = F.sum("runs").over(Window.orderBy("part")) - F.col("runs")
    numbered = starts.join(F.broadcast(sizes.select("part", earlier.alias("earlier"))), "part").withColumn(
        "run", F.col("run") + F.col("earlier")
    )
    first = F.min_by(F.struct(*NATURAL_KEY, "collected_at", "shown"), "place")
    runs = materialize(
        numbered.groupBy("run").agg(first.alias("first"), F.count(F.lit(1)).alias("records")).select("run", "records", "first.*"),
        "versions",
    )
    following = runs.select(
        (F.col("run") - 1).alias("run"), F.struct(*NATURAL_KEY).alias("next_key"), F.col("collected_at").alias("next_from")
    )
    firsts = runs.groupBy(*NATURAL_KEY).agg(F.min("run").alias("first_run"))
    same = F.col("next_key").eqNullSafe(F.struct(*NATURAL_KEY))
    return runs.join(following, "run", "left").join(firsts, NATURAL_KEY).select(
        *NATURAL_KEY,
        (F.col("run") - F.col("first_run") + 1).alias("version"),
        F.col("collected_at").alias("valid_from"),
        F.when(same, F.col("next_from")).alias("valid_to"),
        "records",
        "shown.*",
    )
