"""The five skill-demand and salary marts, and related role-level metrics.

Every mart counts *active* postings: ``is_active`` rows of ``vacancies`` whose
``role_id`` exists in ``job_roles``.  A *cell* is a (role, stored seniority)
pair.  A posting *has* a skill when ``vacancy_skills`` links it to a
``skill_catalog`` id; repeated links count once.  A *comparable* salary is a
``salary_info`` row with a midpoint, currency RUB and period month; each such
row is one observation.

Plan shape: the fact tables meet once, by posting id (one shuffle of links and
postings on ``vacancy_id``); the de-duplication of links reuses that
partitioning; every count is then a partial (map-side) aggregate by cell, so
the hot cells never funnel raw rows into one task.  Cell and month totals are
tiny and joined back by broadcast when adaptive execution sees their size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.functions import numeric as N
from skillgrid.session import materialize
from skillgrid.sources.warehouse import Warehouse

CELL = ["role_code", "role_name", "seniority_level"]
SKILL = ["skill_slug", "skill_name"]
ENTRY_LEVELS = ("intern", "junior")


def active_postings(wh: Warehouse, *extra: str) -> DataFrame:
    """id, role_code, role_name, seniority_level (+ extra vacancy columns) of active postings."""
    roles = wh.job_roles.select(F.col("id").alias("role_id"), "role_code", "role_name")
    return (
        wh.vacancies.filter(F.col("is_active"))
        .select("id", "role_id", "seniority_level", *extra)
        .join(roles, "role_id")
        .drop("role_id")
    )


def posting_skills(wh: Warehouse, active: DataFrame) -> DataFrame:
    """One row per active posting and skill it has, with ``required`` when any link is required.

    Carries every column of ``active`` (its id as ``vacancy_id``).
    """
    skills = wh.skill_catalog.select(F.col("id").alias("skill_id"), *SKILL)
    links = wh.vacancy_skills.select("vacancy_id", "skill_id", "is_required").join(skills, "skill_id")
    postings = active.withColumnRenamed("id", "vacancy_id")
    keys = ["vacancy_id", *[c for c in postings.columns if c != "vacancy_id"], *SKILL]
    return (
        links.join(postings, "vacancy_id")
        .groupBy(*keys)
        .agg(F.max(F.coalesce("is_required", F.lit(False))).alias("required"))
    )


def skill_sets(wh: Warehouse) -> DataFrame:
    """vacancy_id and the sorted distinct skill slugs of every posting with a skill."""
    catalog = wh.skill_catalog.select(F.col("id").alias("skill_id"), "skill_slug")
    links = wh.vacancy_skills.select("vacancy_id", "skill_id").join(catalog, "skill_id")
    return links.groupBy("vacancy_id").agg(F.array_sort(F.collect_set("skill_slug")).alias("skills"))


def comparable_salaries(wh: Warehouse) -> DataFrame:
    """vacancy_id and salary_mid of every comparable salary observation."""
    return (
        wh.salaries_with_mid()
        .filter(
            F.col("salary_mid").isNotNull()
            & (F.col("currency_code") == "RUB")
            & (F.col("salary_period") == "month")
        )
        .select("vacancy_id", "salary_mid")
    )


def _rank_in_cell(cell: list[str]) -> Column:
    order = Window.partitionBy(*cell).orderBy(
        F.col("vacancy_count").desc(), F.col("skill_name").asc(), F.col("skill_slug").asc()
    )
    return F.row_number().over(order).cast("bigint")


def top_skills_by_role(wh: Warehouse) -> DataFrame:
    """Count, share and rank of each skill among the active postings of every cell."""
    active = active_postings(wh)
    totals = active.groupBy(*CELL).agg(F.count(F.lit(1)).alias("cell_total"))
    counts = posting_skills(wh, active).groupBy(*CELL, *SKILL).agg(F.count(F.lit(1)).alias("vacancy_count"))
    return counts.join(totals, CELL).select(
        *CELL,
        *SKILL,
        F.col("vacancy_count").cast("bigint").alias("vacancy_count"),
        N.share("vacancy_count", "cell_total").alias("vacancy_share"),
        _rank_in_cell(CELL).alias("skill_rank"),
    )


def skills_trend_monthly(wh: Warehouse) -> DataFrame:
    """Count and share of each skill per UTC month (publication, else collection) and cell."""
    active = active_postings(wh, "published_at", "collected_at").select(
        "id", *CELL, N.month_start(F.coalesce("published_at", "collected_at")).alias("month_start")
    )
    keys = ["month_start", *CELL]
    totals = active.groupBy(*keys).agg(F.count(F.lit(1)).alias("month_total"))
    counts = posting_skills(wh, active).groupBy(*keys, *SKILL).agg(F.count(F.lit(1)).alias("vacancy_count"))
    return counts.join(totals, keys).select(
        "month_start",
        *CELL,
        *SKILL,
        F.col("vacancy_count").cast("bigint").alias("vacancy_count"),
        N.share("vacancy_count", "month_total").alias("vacancy_share"),
    )


def role_skill_distribution(wh: Warehouse) -> DataFrame:
    """Skill penetration in each cell, the cell's share of the skill at its seniority, required share."""
    active = active_postings(wh)
    totals = active.groupBy(*CELL).agg(F.count(F.lit(1)).alias("cell_total"))
    counts = posting_skills(wh, active).groupBy(*CELL, *SKILL).agg(
        F.count(F.lit(1)).alias("vacancy_count"),
        F.count_if(F.col("required")).alias("required_count"),
    )
    across_roles = Window.partitionBy("seniority_level", "skill_slug")
    return counts.join(totals, CELL).select(
        *CELL,
        *SKILL,
        F.col("vacancy_count").cast("bigint").alias("vacancy_count"),
        N.share("vacancy_count", "cell_total").alias("skill_penetration_in_role"),
        N.share(F.col("vacancy_count"), F.sum("vacancy_count").over(across_roles)).alias("role_share_of_skill"),
        N.share("required_count", "vacancy_count").alias("required_share"),
    )


def _cell_salary_stats(observations: DataFrame, median) -> DataFrame:
    return observations.groupBy(*CELL).agg(
        F.count_distinct("id").alias("salary_vacancies"),
        median(F.col("salary_mid")).alias("median_mid"),
        F.sum("salary_mid").alias("sum_mid"),
        F.count("salary_mid").alias("n_obs"),
    )


def junior_roles_overview(wh: Warehouse, median=N.exact_median) -> DataFrame:
    """Volume, salary coverage, median and mean comparable salary of intern and junior cells."""
    active = active_postings(wh).filter(F.col("seniority_level").isin(*ENTRY_LEVELS))
    totals = active.groupBy(*CELL).agg(F.count(F.lit(1)).alias("total_vacancies"))
    observations = active.join(comparable_salaries(wh).withColumnRenamed("vacancy_id", "id"), "id")
    stats = _cell_salary_stats(observations, median)
    salary_vacancies = F.coalesce(F.col("salary_vacancies"), F.lit(0)).cast("bigint")
    return totals.join(stats, CELL, "left").select(
        *CELL,
        F.col("total_vacancies").cast("bigint").alias("total_vacancies"),
        salary_vacancies.alias("salary_vacancies"),
        N.share(salary_vacancies, F.col("total_vacancies")).alias("salary_coverage"),
        F.col("median_mid").cast("double").alias("median_salary_mid"),
        N.mean_cents(F.col("sum_mid"), F.col("n_obs")).alias("average_salary_mid"),
    )


def approx_junior_salary_median(wh: Warehouse) -> DataFrame:
    """junior_roles_overview with sketch-based medians for very large cells."""
    return junior_roles_overview(wh, median=N.approx_median)


def _salaries_by_skill(wh: Warehouse, cell: list[str], skill: list[str], *extra: str, written: bool = True) -> DataFrame:
    """Per cell, skill and salary value: how many observations have the skill (n_with) and lack it (n_without).

    A cell's skills are those of its postings with a comparable salary.  Every
    observation is counted once for each skill it has and once for the whole
    cell.  These counts are small next to the facts and written once, so the
    facts are read once; what lacks a skill is the difference of two counts.
    """
    postings = active_postings(wh, *extra).withColumnRenamed("id", "vacancy_id")
    catalog = wh.skill_catalog.select(F.col("id").alias("skill_id"), F.struct(*skill).alias("skill"))
    skill_sets = (
        wh.vacancy_skills.select("vacancy_id", "skill_id")
        .join(catalog, "skill_id")
        .groupBy("vacancy_id")
        .agg(F.collect_set("skill").alias("skills"))
    )
    whole_cell = F.array(F.lit(None).cast(catalog.schema["skill"].dataType))
    counts = (
        comparable_salaries(wh)
        .join(postings, "vacancy_id")
        .join(skill_sets, "vacancy_id", "left")
        .select(*cell, "salary_mid", F.explode(F.coalesce(F.concat(whole_cell, "skills"), whole_cell)).alias("skill"))
        .groupBy(*cell, "skill", "salary_mid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if written:
        counts = materialize(counts, "salary-counts")
    having = counts.filter(F.col("skill").isNotNull()).withColumnRenamed("n", "n_with")
    everyone = counts.filter(F.col("skill").isNull()).drop("skill").withColumnRenamed("n", "n_all")
    n_with = F.coalesce("n_with", F.lit(0))
    return (
        having.select(*cell, "skill")
        .distinct()
        .join(everyone, cell)
        .join(having, [*cell, "skill", "salary_mid"], "left")
        .select(*cell, "skill.*", "salary_mid", n_with.alias("n_with"), (F.col("n_all") - n_with).alias("n_without"))
    )


def _premium_columns(with_med: Column, without_med: Column) -> list[Column]:
    return [
        with_med.cast("double").alias("median_salary_with_skill"),
        without_med.cast("double").alias("median_salary_without_skill"),
        N.premium_abs(with_med, without_med).alias("salary_premium_abs"),
        N.premium_pct(with_med, without_med).alias("salary_premium_pct"),
    ]


def _exact_stats() -> list[Column]:
    """Observations and exact medians with and without a skill."""
    return [
        F.sum("n_with").alias("n_with"),
        F.sum("n_without").alias("n_without"),
        N.exact_median(F.col("salary_mid"), F.col("n_with")).alias("with_med"),
        N.exact_median(F.col("salary_mid"), F.col("n_without")).alias("without_med"),
    ]


def _premium_rows(stats: DataFrame, cell: list = CELL) -> DataFrame:
    """The premium mart from counts and medians per cell and skill; rows with an empty side are dropped."""
    return stats.filter((F.col("n_with") > 0) & (F.col("n_without") > 0)).select(
        *cell,
        *SKILL,
        F.col("n_with").cast("bigint").alias("vacancies_with_skill"),
        F.col("n_without").cast("bigint").alias("vacancies_without_skill"),
        *_premium_columns(F.col("with_med"), F.col("without_med")),
    )


def skill_salary_premium(wh: Warehouse, written: bool = True) -> DataFrame:
    """Median comparable salary with versus without each skill, within every cell.

    Unless ``written`` is false, the counts below it are written at once, which
    fixes the result; a view must not do so, as it has to follow its tables.

    Both medians are weighted percentiles over distinct salary values, so a
    hot cell costs memory in proportion to its distinct salaries, not its rows.
    """
    return _premium_rows(_salaries_by_skill(wh, CELL, SKILL, written=written).groupBy(*CELL, *SKILL).agg(*_exact_stats()))


def approx_skill_salary_premium(wh: Warehouse) -> DataFrame:
    """skill_salary_premium for cells with very many distinct salaries.

    Each median is the first salary that at least half of its side's
    observations reach up to: an observed value, never one between two.  It
    comes from running totals over sorted rows, which can spill to disk.
    """
    side = Window.partitionBy(*CELL, *SKILL)
    upto = side.orderBy("salary_mid")
    rows = _salaries_by_skill(wh, CELL, SKILL).select(
        "*",
        *(
            (2 * F.sum(n).over(upto) >= F.sum(n).over(side)).alias(f"{n}_half")
            for n in ("n_with", "n_without")
        ),
    )
    median = lambda half: F.min(F.when(F.col(half), F.col("salary_mid"))).cast("decimal(13,3)")
    stats = rows.groupBy(*CELL, *SKILL).agg(
        F.sum("n_with").alias("n_with"),
        F.sum("n_without").alias("n_without"),
        median("n_with_half").alias("with_med"),
        median("n_without_half").alias("without_med"),
    )
    return _premium_rows(stats)


def share_metric(wh: Warehouse) -> DataFrame:
    """Per stored role: active postings, those with a comparable salary, and their share."""
    active = wh.vacancies.filter(F.col("is_active")).select("id", "role_id")
    with_salary = comparable_salaries(wh).select(F.col("vacancy_id").alias("id")).distinct()
    per_role = active.join(with_salary.withColumn("has_salary", F.lit(True)), "id", "left").groupBy("role_id").agg(
        F.count_distinct("id").alias("active_postings"),
        F.count_distinct(F.when(F.col("has_salary"), F.col("id"))).alias("salary_postings"),
    )
    roles = wh.job_roles.select(F.col("id").alias("role_id"), "role_code")
    active_n = F.coalesce("active_postings", F.lit(0)).cast("bigint")
    salary_n = F.coalesce("salary_postings", F.lit(0)).cast("bigint")
    return roles.join(per_role, "role_id", "left").select(
        "role_code",
        active_n.alias("active_postings"),
        salary_n.alias("salary_postings"),
        N.share(salary_n, active_n).alias("salary_share"),
    )


def skill_premium_by_city(wh: Warehouse) -> DataFrame:
    """Median comparable salary with versus without each skill, within every role and city.

    Cities group exactly as stored; postings without one form their own cell.
    """
    keyed = wh.with_tables(vacancies=wh.vacancies.withColumn("city_key", F.coalesce(F.concat(F.lit("="), "city"), F.lit(""))))
    cell = ["role_code", "city_key"]
    stats = _salaries_by_skill(keyed, cell, SKILL, "city_key").groupBy(*cell, *SKILL).agg(*_exact_stats())
    city = F.when(F.col("city_key") != "", F.substring("city_key", 2, 1 << 30)).alias("city")
    return _premium_rows(stats, [F.col("role_code"), city])


def premium_metric(wh: Warehouse) -> DataFrame:
    """Per role and skill, the relative premium of postings with the skill, all seniorities pooled."""
    key = ["role_code", "skill_slug"]
    stats = _salaries_by_skill(wh, key[:1], key[1:]).groupBy(*key).agg(
        F.sum("n_without").alias("n_without"),
        N.exact_median(F.col("salary_mid"), F.col("n_with")).alias("with_med"),
        N.exact_median(F.col("salary_mid"), F.col("n_without")).alias("without_med"),
    )
    without_med = F.when(F.col("n_without") > 0, F.col("without_med"))
    return stats.select(
        *key,
        F.col("with_med").cast("double").alias("median_with"),
        without_med.cast("double").alias("median_without"),
        N.premium_pct(F.col("with_med"), without_med).alias("premium_pct"),
    )


def location_format_breakdown(wh: Warehouse) -> DataFrame:
    """Active postings of each role by country, city and work format, with their share of the role."""
    active = active_postings(wh, "country", "city", "work_format")
    keys = ["role_code", "country", "city", "work_format"]
    counts = active.groupBy(*keys).agg(F.count(F.lit(1)).alias("postings"))
    role_total = Window.partitionBy("role_code")
    return counts.select(
        *keys,
        F.col("postings").cast("bigint").alias("postings"),
        N.share(F.col("postings"), F.sum("postings").over(role_total)).alias("role_share"),
    )


MARTS = {
    "top_skills_by_role": top_skills_by_role,
    "skills_trend_monthly": skills_trend_monthly,
    "role_skill_distribution": role_skill_distribution,
    "junior_roles_overview": junior_roles_overview,
    "skill_salary_premium": skill_salary_premium,
}

# The same, defined without reading anything yet.
MART_VIEWS = MARTS | {"skill_salary_premium": partial(skill_salary_premium, written=False)}
