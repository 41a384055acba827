"""Bring a warehouse that was written without constraints under its rules.

Tables are judged parents first, so a removed posting takes its salary, links
and payload along.  Every removed row keeps its columns and gets a ``reason``:

* ``broke_rule``: it fails a value rule or lacks a required value;
* ``without_parent``: it refers to a row that isn't there or was removed;
* ``repeated_key``: among the other rows, a later one has the same key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.operators.audits import FOREIGN_KEYS, REQUIRED, UNIQUE_KEYS, breaks_rule, value_rules
from skillgrid.session import materialize
from skillgrid.sources.warehouse import Warehouse

PARENTS_FIRST = ["job_roles", "skill_catalog", "vacancies", "salary_info", "vacancy_skills", "raw_source_metadata"]
REASONS = ["broke_rule", "without_parent", "repeated_key"]


@dataclass(frozen=True)
class Enforced:
    """The rows that obey, and the removed ones by table with their ``reason``."""

    warehouse: Warehouse
    removed: dict[str, DataFrame]
    report: DataFrame


def _breaks_a_rule(table: str) -> Column:
    tests = [breaks_rule(test) for _, test in value_rules()[table]]
    return reduce(Column.__or__, tests + [F.col(c).isNull() for c in REQUIRED[table]])


def _mark_orphans(rows: DataFrame, table: str, kept: dict[str, DataFrame]) -> DataFrame:
    """Add ``_orphan``: some reference points to no kept row.  Ids of kept rows are unique."""
    orphan = F.lit(False)
    for name, child, column, parent in FOREIGN_KEYS:
        if child == table:
            known = kept[parent].select(F.col("id").alias(column), F.lit(True).alias(f"_{name}"))
            rows = rows.join(known, column, "left")
            orphan = orphan | (F.col(column).isNotNull() & F.col(f"_{name}").isNull())
    return rows.withColumn("_orphan", orphan)


def _mark_repeated(rows: DataFrame, table: str) -> DataFrame:
    """Add ``_repeated``: a row without another reason shares a key with a later one.

    Only keys that do repeat meet the rows again, with the latest of their rows.
    """
    time = "collected_at" if "collected_at" in rows.columns else "created_at"
    age = F.struct(time, *[c for c in ("id",) if c in rows.columns], "_row")
    free = F.col("_reason").isNull()
    repeated = F.lit(False)
    for name, cols in [(name, cols) for t, name, cols in UNIQUE_KEYS if t == table]:
        latest = (
            rows.filter(free)
            .dropna(subset=cols)
            .groupBy(*cols)
            .agg(F.max(age).alias(f"_latest_{name}"), F.count(F.lit(1)).alias("_n"))
            .filter("_n > 1")
            .drop("_n")
        )
        rows = rows.join(latest, cols, "left")
        repeated = repeated | F.coalesce(age < F.col(f"_latest_{name}"), F.lit(False))
    return rows.withColumn("_repeated", free & repeated)


def _judge(rows: DataFrame, table: str, kept: dict[str, DataFrame]) -> DataFrame:
    """The table's rows with their ``reason``, null for those that stay; written once."""
    columns = rows.columns
    # Numbers tell copies apart, so they are written before anything depends on them.
    numbered = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), f"numbered-{table}")
    marked = _mark_orphans(numbered, table, kept).withColumn(
        "_reason", F.when(_breaks_a_rule(table), REASONS[0]).when(F.col("_orphan"), REASONS[1])
    )
    judged = _mark_repeated(marked, table)
    reason = F.coalesce("_reason", F.when(F.col("_repeated"), REASONS[2]))
    return materialize(judged.select(*columns, reason.alias("reason")), f"judged-{table}")


def enforce_rules(wh: Warehouse) -> Enforced:
    """Split every table into rows that obey and rows to quarantine; ``report`` counts both."""
    kept: dict[str, DataFrame] = {}
    removed: dict[str, DataFrame] = {}
    counts = []
    for table in PARENTS_FIRST:
        judged = _judge(wh.tables()[table], table, kept)
        kept[table] = judged.filter(F.col("reason").isNull()).drop("reason")
        removed[table] = judged.filter(F.col("reason").isNotNull())
        counts.append(
            judged.agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("rows_before"),
                *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
                F.count_if(F.col("reason").isNull()).alias("kept"),
            )
        )
    return Enforced(Warehouse(**kept), removed, reduce(DataFrame.unionByName, counts))
