"""Report queries behind the market dashboard, over the serving queries.

A *slice* is a role filter plus seniority levels; the dashboard defaults to
entry-level postings (junior and intern) with the top 15 skills per cell.
Everything here works on mart outputs, whose size is bounded by
cells x skills x months, so global orderings and small limits are cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.plans import marts, serving
from skillgrid.session import materialize
from skillgrid.sources.warehouse import Warehouse

DEFAULT_LEVELS = ("junior", "intern")
SLICE_RANK_LIMIT = 15

# Display labels of the report layouts (Russian UI): seniority levels, and the
# placeholder shown for missing values.
SENIORITY_LABELS = {
    "intern": "Стажер",
    "junior": "Junior",
    "middle": "Middle",
    "senior": "Senior",
    "lead": "Lead",
    "unknown": "Не указан",
}
MISSING_LABEL = "нет данных"
ROUBLE = "₽"


def trends_for_skills(
    wh: Warehouse,
    role_code: str | None = None,
    seniority_levels: Sequence[str] | None = None,
    skill_slugs: Sequence[str] | None = None,
) -> DataFrame:
    """Monthly trend rows of the chosen skills in a slice; no skills chosen means all.

    The union of one trend query per chosen slug is one ``isin`` filter.
    """
    rows = marts.skills_trend_monthly(wh)
    rows = serving.apply_filters(
        rows,
        role_code=role_code,
        seniority_level=seniority_levels,
        skill_slug=sorted(set(skill_slugs or [])),
    )
    return rows


def skill_options(
    wh: Warehouse, role_code: str | None = None, seniority_levels: Sequence[str] | None = DEFAULT_LEVELS
) -> DataFrame:
    """Distinct skills of the slice's top-skill rows in case-insensitive order; the first three are preselected."""
    return _options(serving.query_top_skills(wh, role_code, seniority_levels, SLICE_RANK_LIMIT))


def _options(top: DataFrame) -> DataFrame:
    options = top.select("skill_name", "skill_slug").distinct()
    numbered = serving.with_position(
        options, F.lower("skill_name"), F.col("skill_name"), F.col("skill_slug")
    )
    return numbered.withColumn("is_default", F.col("position") <= 3)


def available_periods(
    wh: Warehouse,
    role_code: str | None = None,
    seniority_levels: Sequence[str] | None = None,
    skill_slugs: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct months (YYYY-MM) of the chosen skills' trend rows, in order."""
    months = trends_for_skills(wh, role_code, seniority_levels, skill_slugs).select(
        F.date_format("month_start", "yyyy-MM").alias("period")
    ).distinct()
    return serving.with_position(months, F.col("period"))


def filter_period(
    wh: Warehouse,
    period: str = "all",
    role_code: str | None = None,
    seniority_levels: Sequence[str] | None = None,
    skill_slugs: Sequence[str] | None = None,
) -> DataFrame:
    """Trend rows of one month ('YYYY-MM'), or every row for 'all'."""
    rows = trends_for_skills(wh, role_code, seniority_levels, skill_slugs)
    if period == "all":
        return rows
    first_day = F.to_date(F.lit(f"{period}-01"), "yyyy-MM-dd")
    return rows.filter(F.col("month_start") == first_day)


def leading_skills(
    wh: Warehouse,
    k: int = 6,
    role_code: str | None = None,
    seniority_levels: Sequence[str] | None = DEFAULT_LEVELS,
) -> DataFrame:
    """First k rows of the slice in top-skill order (they come from the first cell), numbered from 1."""
    top = serving.query_top_skills(wh, role_code, seniority_levels, SLICE_RANK_LIMIT)
    return top.filter(F.col("position") <= int(k)).select(
        F.col("position").alias("tile_no"),
        "role_code",
        "seniority_level",
        "skill_slug",
        "skill_name",
        "vacancy_count",
        "vacancy_share",
    )


def role_skill_matrix(wh: Warehouse, seniority_levels: Sequence[str] | None = DEFAULT_LEVELS) -> DataFrame:
    """Skill share in percent by (seniority, skill) and role; missing combinations are 0.

    A pivot on role (the roles are those of the slice, at most the stored
    roles) followed by an unpivot fills every combination without pairing rows.
    The pivot looks up the roles first, so the slice is written once for both.
    """
    top = materialize(serving.query_top_skills(wh, None, seniority_levels, SLICE_RANK_LIMIT), "top-skills")
    wide = top.groupBy("seniority_level", "skill_name").pivot("role_code").agg(F.max("vacancy_share"))
    role_columns = [c for c in wide.columns if c not in ("seniority_level", "skill_name")]
    if not role_columns:
        return top.select(
            "seniority_level", "skill_name", "role_code", F.lit(0.0).alias("share_pct")
        ).limit(0)
    long = wide.unpivot(
        ["seniority_level", "skill_name"],
        [F.col(f"`{c}`").alias(c) for c in role_columns],
        "role_code",
        "vacancy_share",
    )
    return long.select(
        "seniority_level",
        "skill_name",
        "role_code",
        (F.coalesce(F.col("vacancy_share"), F.lit(0.0)) * F.lit(100.0)).alias("share_pct"),
    )


def top_premiums(
    wh: Warehouse,
    role_code: str | None = None,
    seniority_levels: Sequence[str] | None = DEFAULT_LEVELS,
    skill_slug: str | None = None,
    limit: int = 12,
) -> DataFrame:
    """The largest non-null absolute premiums of the slice; rank 1 is the leader."""
    rows = serving.query_salary_premium(wh, skill_slug, role_code, seniority_levels).filter(
        F.col("salary_premium_abs").isNotNull()
    )
    order = Window.orderBy(
        F.col("salary_premium_abs").desc(),
        F.col("skill_name"),
        F.col("skill_slug"),
        F.col("role_code"),
        F.col("seniority_level"),
    )
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= int(limit))
    return ranked.select(
        "rank",
        "role_code",
        "seniority_level",
        "skill_slug",
        "skill_name",
        "salary_premium_abs",
        "salary_premium_pct",
        (F.col("rank") == 1).alias("is_leader"),
    )


def top_entry_role(wh: Warehouse) -> DataFrame:
    """The intern or junior cell with the most postings (ties: overview display order)."""
    rows = serving.query_junior_overview(wh)
    order = Window.orderBy(F.col("total_vacancies").desc(), F.col("position"))
    return (
        rows.withColumn("_pick", F.row_number().over(order))
        .filter(F.col("_pick") == 1)
        .select("role_code", "role_name", "seniority_level", "total_vacancies", "salary_coverage", "median_salary_mid")
    )


def market_summary(
    wh: Warehouse, role_code: str | None = None, seniority_levels: Sequence[str] | None = DEFAULT_LEVELS
) -> DataFrame:
    """One-row summary of a slice: skills, rows, leading skill, largest premium, roles, trend points.

    The parts are tagged, unioned and reduced by one global aggregate, which
    always yields exactly one row.  Three of the parts need the slice's top
    skills, which are therefore written once.
    """
    top = materialize(serving.query_top_skills(wh, role_code, seniority_levels, SLICE_RANK_LIMIT), "top-skills")
    options = _options(top).filter(F.col("is_default"))
    first_skill = options.filter(F.col("position") == 1).select("skill_slug")
    premiums = serving.apply_filters(
        marts.skill_salary_premium(wh), role_code=role_code, seniority_level=seniority_levels
    ).join(first_skill, "skill_slug", "left_semi")
    trend_rows = trends_for_skills(wh, role_code, seniority_levels).join(
        options.select("skill_slug"), "skill_slug", "left_semi"
    )

    def part(df: DataFrame, kind: str, slug=None, name=None, order=None, value=None) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            (slug if slug is not None else F.lit(None).cast("string")).alias("slug"),
            (name if name is not None else F.lit(None).cast("string")).alias("name"),
            (order if order is not None else F.lit(None).cast("bigint")).alias("ord"),
            (value if value is not None else F.lit(None).cast("double")).alias("value"),
        )

    tagged = (
        part(top, "top", F.col("skill_slug"), F.col("skill_name"), F.col("position"))
        .unionByName(part(premiums, "premium", value=F.col("salary_premium_abs")))
        .unionByName(part(wh.job_roles, "role"))
        .unionByName(part(trend_rows, "trend"))
    )
    is_top = F.col("kind") == "top"
    return tagged.agg(
        F.count_distinct(F.when(is_top, F.col("slug"))).cast("bigint").alias("distinct_skills"),
        F.count_if(is_top).cast("bigint").alias("slice_rows"),
        F.min_by(F.when(is_top, F.col("name")), F.when(is_top, F.col("ord"))).alias("leading_skill"),
        F.max(F.when(F.col("kind") == "premium", F.col("value"))).alias("largest_premium"),
        F.count_if(F.col("kind") == "role").cast("bigint").alias("role_count"),
        F.count_if(F.col("kind") == "trend").cast("bigint").alias("trend_points"),
    )


def format_percent(value: Column) -> Column:
    """0.125 -> '12.5%'; null -> placeholder."""
    text = F.regexp_replace(F.format_number(value * F.lit(100), 1), ",", "")
    return F.when(value.isNull(), F.lit(MISSING_LABEL)).otherwise(F.concat(text, F.lit("%")))


def format_grouped(value: Column) -> Column:
    """Integer part grouped by spaces: 150000 -> '150 000'."""
    return F.regexp_replace(F.format_number(F.round(value, 0), 0), ",", " ")


def format_money(value: Column) -> Column:
    """150000 -> '150 000 ₽'; null -> placeholder."""
    return F.when(value.isNull(), F.lit(MISSING_LABEL)).otherwise(
        F.concat(format_grouped(value), F.lit(" " + ROUBLE))
    )


def format_count(value: Column) -> Column:
    """Space-grouped integer; null shows as 0."""
    return format_grouped(F.coalesce(value, F.lit(0)))


def seniority_label(value: Column) -> Column:
    labels = F.create_map(*[F.lit(x) for pair in SENIORITY_LABELS.items() for x in pair])
    return F.coalesce(F.try_element_at(labels, value), value)


def report_tables(wh: Warehouse, seniority_levels: Sequence[str] | None = DEFAULT_LEVELS) -> dict[str, DataFrame]:
    """Four export layouts with display column names, labels and formatted numbers."""
    top = serving.query_top_skills(wh, None, seniority_levels, SLICE_RANK_LIMIT)
    premium = serving.query_salary_premium(wh, None, None, seniority_levels)
    junior = serving.query_junior_overview(wh)
    trends = serving.query_skill_trends(wh, None, None, seniority_levels)
    return {
        "top_skills": top.orderBy("position").select(
            F.col("role_name").alias("Роль"),
            seniority_label(F.col("seniority_level")).alias("Уровень"),
            F.col("skill_rank").alias("Место"),
            F.col("skill_name").alias("Навык"),
            format_count(F.col("vacancy_count")).alias("Вакансий"),
            format_percent(F.col("vacancy_share")).alias("Доля"),
        ),
        "salary": premium.orderBy("position").select(
            F.col("role_name").alias("Роль"),
            seniority_label(F.col("seniority_level")).alias("Уровень"),
            F.col("skill_name").alias("Навык"),
            format_count(F.col("vacancies_with_skill")).alias("С навыком"),
            format_count(F.col("vacancies_without_skill")).alias("Без навыка"),
            format_money(F.col("median_salary_with_skill")).alias("Медиана с навыком"),
            format_money(F.col("median_salary_without_skill")).alias("Медиана без навыка"),
            format_money(F.col("salary_premium_abs")).alias("Премия"),
            format_percent(F.col("salary_premium_pct")).alias("Премия, %"),
        ),
        "junior": junior.orderBy("position").select(
            F.col("role_name").alias("Роль"),
            seniority_label(F.col("seniority_level")).alias("Уровень"),
            format_count(F.col("total_vacancies")).alias("Вакансий"),
            format_count(F.col("salary_vacancies")).alias("С зарплатой"),
            format_percent(F.col("salary_coverage")).alias("Покрытие"),
            format_money(F.col("median_salary_mid")).alias("Медиана"),
            format_money(F.col("average_salary_mid")).alias("Среднее"),
        ),
        "trends": trends.orderBy("position").select(
            F.date_format("month_start", "yyyy-MM").alias("Месяц"),
            F.col("role_name").alias("Роль"),
            seniority_label(F.col("seniority_level")).alias("Уровень"),
            F.col("skill_name").alias("Навык"),
            format_count(F.col("vacancy_count")).alias("Вакансий"),
            format_percent(F.col("vacancy_share")).alias("Доля"),
        ),
    }


def report_tables_long(wh: Warehouse, seniority_levels: Sequence[str] | None = DEFAULT_LEVELS) -> DataFrame:
    """All four layouts in one long table: layout, row number, column label, formatted value."""
    parts = []
    for layout, df in report_tables(wh, seniority_levels).items():
        numbered = df.withColumn("row_no", F.monotonically_increasing_id())
        numbered = numbered.withColumn("row_no", F.row_number().over(Window.orderBy("row_no")).cast("bigint"))
        cells = F.array(
            *[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns]
        )
        parts.append(
            numbered.select(F.lit(layout).alias("layout"), "row_no", F.inline(cells))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def readiness_report(wh: Warehouse) -> DataFrame:
    """Per serving dataset: rows and success/warning/error, plus three roll-ups."""
    spark = wh.vacancies.sparkSession
    checks = {
        "roles": lambda: serving.list_roles(wh),
        "top_skills": lambda: serving.query_top_skills(wh, rank_limit=10),
        "skill_trends": lambda: serving.query_skill_trends(wh),
        "salary_premium": lambda: serving.query_salary_premium(wh),
        "junior_overview": lambda: serving.query_junior_overview(wh),
    }
    counts: dict[str, int | None] = {}
    for name, build in checks.items():
        try:
            counts[name] = build().count()
        except Exception:  # a failing dataset is reported, not raised
            counts[name] = None

    def status(n: int | None) -> str:
        return "error" if n is None else ("success" if n > 0 else "warning")

    rows = [(name, n, status(n)) for name, n in counts.items()]
    store_ready = (counts["roles"] or 0) > 0 or (counts["top_skills"] or 0) > 0
    marts_ready = all(counts[k] is not None for k in ("top_skills", "skill_trends", "salary_premium"))
    data_present = (counts["top_skills"] or 0) + (counts["junior_overview"] or 0) > 0
    rows += [
        ("store_ready", None, "success" if store_ready else "warning"),
        ("marts_ready", None, "success" if marts_ready else "error"),
        ("data_present", None, "success" if data_present else "warning"),
    ]
    return spark.createDataFrame(rows, "check_name string, row_count bigint, status string")
