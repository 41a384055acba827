"""From new crawl files to published marts in one run.

Good records are merged into the warehouse, bad ones go to a quarantine, and
the five marts are computed anew.  Readers follow one manifest, written last:
it names the warehouse, the marts, the quarantine and the counts per file.  A
run that stops earlier changes nothing they see.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.plans import lifecycle, marts
from skillgrid.plans.ingest import quarantine_ingest
from skillgrid.session import materialize
from skillgrid.sources.warehouse import Warehouse, read_snapshot, write_snapshot

SKILL_CELL = ["role_code", "seniority_level", "skill_slug"]


@dataclass(frozen=True)
class Refresh:
    """What one run published, and how skill demand changed by it."""

    warehouse: Warehouse
    quarantine: DataFrame
    files: DataFrame
    changes: DataFrame


def demand_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Postings and rank of every skill in its cell, in two states of the top-skills mart."""

    def state(mart: DataFrame, name: str) -> DataFrame:
        return mart.select(*SKILL_CELL, F.col("vacancy_count").alias(f"postings_{name}"), F.col("skill_rank").alias(f"rank_{name}"))

    both = state(before, "before").join(state(after, "after"), SKILL_CELL, "full_outer")
    counts = [F.coalesce(f"postings_{name}", F.lit(0).cast("bigint")).alias(f"postings_{name}") for name in ("before", "after")]
    return both.select(*SKILL_CELL, *counts, "rank_before", "rank_after")


def refresh_from_crawls(wh: Warehouse, feed: DataFrame, root: str, run_ts: datetime) -> Refresh:
    """Load ``feed`` into ``wh``, and publish the new warehouse and its marts below ``root``."""
    spark = feed.sparkSession
    before = materialize(marts.top_skills_by_role(wh), "top-skills-before")
    loaded = quarantine_ingest(wh, feed, run_ts)
    version = lifecycle.new_version(root)
    loaded.rejects.write.parquet(f"{version}/quarantine")
    loaded.report.write.parquet(f"{version}/files")
    after = read_snapshot(spark, write_snapshot(loaded.warehouse, f"{version}/warehouse"))
    lifecycle.publish_marts(after, root, version)
    return Refresh(
        after,
        spark.read.parquet(f"{version}/quarantine"),
        spark.read.parquet(f"{version}/files"),
        demand_changes(before, lifecycle.read_mart(spark, root, "top_skills_by_role")),
    )


def published_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse that the published marts were computed from, to load the next crawls into."""
    return read_snapshot(spark, f"{lifecycle.published_version(spark, root)}/warehouse")
