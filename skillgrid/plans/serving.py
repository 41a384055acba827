"""Parameterised serving queries over the marts.

Filters are ANDed; a null or empty value, or an empty list, means "no
filter".  Filters apply after a mart is computed, so they never change a
denominator or a rank.  Each query adds ``position``, the 1-based place in its
display order, so consumers can page through results without a global sort on
their side.  The windows that number rows run over mart outputs, which are
bounded by cells x skills (x months), not by postings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.plans import marts
from skillgrid.sources.warehouse import Warehouse

MAX_RANK_LIMIT = 30


def _given(value) -> bool:
    if value is None:
        return False
    if isinstance(value, str):
        return value != ""
    return len(value) > 0


def apply_filters(df: DataFrame, **filters) -> DataFrame:
    """Filter ``column == value`` (str) or ``column IN values`` (list) for each given filter."""
    for column, value in filters.items():
        if not _given(value):
            continue
        if isinstance(value, str):
            df = df.filter(F.col(column) == F.lit(value))
        else:
            df = df.filter(F.col(column).isin(list(value)))
    return df


def with_position(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``position`` (1-based) in the given total order."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def list_roles(wh: Warehouse) -> DataFrame:
    """Every stored role's code and name, numbered in name order (binary), then code."""
    return with_position(
        wh.job_roles.select("role_code", "role_name"), F.col("role_name").asc(), F.col("role_code").asc()
    )


def query_top_skills(
    wh: Warehouse,
    role_code: str | None = None,
    seniority_levels: Sequence[str] | None = None,
    rank_limit: int = 10,
) -> DataFrame:
    """Top skills of every cell up to ``rank_limit`` (a per-cell limit), optionally filtered."""
    if not 1 <= int(rank_limit) <= MAX_RANK_LIMIT:
        raise ValueError(f"rank_limit must be between 1 and {MAX_RANK_LIMIT}, got {rank_limit}")
    top = marts.top_skills_by_role(wh).filter(F.col("skill_rank") <= int(rank_limit))
    top = apply_filters(top, role_code=role_code, seniority_level=seniority_levels)
    return with_position(top, F.col("role_code"), F.col("seniority_level"), F.col("skill_rank"))


def query_skill_trends(
    wh: Warehouse,
    skill_slug: str | None = None,
    role_code: str | None = None,
    seniority_levels: Sequence[str] | None = None,
) -> DataFrame:
    """Monthly trend rows in display order: month, cell, count descending, skill name."""
    rows = apply_filters(
        marts.skills_trend_monthly(wh),
        skill_slug=skill_slug,
        role_code=role_code,
        seniority_level=seniority_levels,
    )
    return with_position(
        rows,
        F.col("month_start"),
        F.col("role_code"),
        F.col("seniority_level"),
        F.col("vacancy_count").desc(),
        F.col("skill_name"),
        F.col("skill_slug"),
    )


def query_salary_premium(
    wh: Warehouse,
    skill_slug: str | None = None,
    role_code: str | None = None,
    seniority_levels: Sequence[str] | None = None,
) -> DataFrame:
    """Premium rows, largest absolute premium first within each cell."""
    rows = apply_filters(
        marts.skill_salary_premium(wh),
        skill_slug=skill_slug,
        role_code=role_code,
        seniority_level=seniority_levels,
    )
    return with_position(
        rows,
        F.col("role_code"),
        F.col("seniority_level"),
        F.col("salary_premium_abs").desc(),
        F.col("skill_name"),
        F.col("skill_slug"),
    )


def query_skill_distribution(
    wh: Warehouse,
    role_code: str | None = None,
    skill_slug: str | None = None,
    seniority_levels: Sequence[str] | None = None,
) -> DataFrame:
    """Distribution rows ordered by skill name, then the role's share of the skill."""
    rows = apply_filters(
        marts.role_skill_distribution(wh),
        role_code=role_code,
        skill_slug=skill_slug,
        seniority_level=seniority_levels,
    )
    return with_position(
        rows,
        F.col("skill_name"),
        F.col("role_share_of_skill").desc(),
        F.col("role_code"),
        F.col("seniority_level"),
        F.col("skill_slug"),
    )


def query_junior_overview(wh: Warehouse) -> DataFrame:
    """Every intern and junior overview row: seniority, then volume descending, then role."""
    return with_position(
        marts.junior_roles_overview(wh),
        F.col("seniority_level"),
        F.col("total_vacancies").desc(),
        F.col("role_code"),
    )
