"""Marts, reports and audits on a small warehouse, against results worked out by hand.

All postings are made up for the tests.
"""

from datetime import datetime
from decimal import Decimal

import pytest
from skillgrid.plans import marts, reports, serving
from skillgrid.sources.warehouse import Warehouse

NOW = datetime(2025, 3, 1)
JANUARY, FEBRUARY = datetime(2025, 1, 20), datetime(2025, 2, 3)
ROLES = [(1, "bi_analyst", "BI Analyst", "analytics"), (2, "data_engineer", "Data Engineer", "data")]
SKILLS = {1: "SQL", 2: "Python", 3: "Airflow", 4: "dbt"}
# id, role, seniority, active, published, skills (negative: not required), salary, currency
POSTINGS = [
    (1, 1, "junior", True, JANUARY, [1, -2], 100, "RUB"),
    (2, 1, "junior", True, JANUARY, [1, 4], 140, "RUB"),
    (3, 1, "junior", True, FEBRUARY, [], 90, "RUB"),
    (4, 1, "junior", True, FEBRUARY, [-1], None, None),
    (5, 2, "junior", True, FEBRUARY, [2, 3], 200, "USD"),
    (6, 2, "intern", True, FEBRUARY, [2], 300, "RUB"),
    (7, 1, "junior", False, FEBRUARY, [1], 1000, "RUB"),
    (8, 2, "senior", True, JANUARY, [1], 500, "RUB"),
]


def warehouse(spark, postings=POSTINGS) -> Warehouse:
    empty = Warehouse.empty(spark)
    rows = {
        "job_roles": [(*role, NOW) for role in ROLES],
        "skill_catalog": [(i, name, name.lower(), None, True, NOW) for i, name in SKILLS.items()],
        "vacancies": [
            (i, "manual", str(i), role, "t", "c", None, "Russia", level, "full_time", "office", None, None, at, NOW, active, NOW, NOW)
            for i, role, level, active, at, *_ in postings
        ],
        "salary_info": [
            (p[0], Decimal(p[6]), None, p[7], "gross", "month", None, NOW) for p in postings if p[6] is not None
        ],
        "vacancy_skills": [(p[0], abs(s), s > 0, "manual", NOW) for p in postings for s in p[5]],
    }
    return empty.with_tables(**{name: spark.createDataFrame(r, empty.tables()[name].schema) for name, r in rows.items()})


@pytest.fixture(scope="module")
def wh(spark):
    return warehouse(spark)


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def in_order(df, *columns):
    return [tuple(r) for r in df.orderBy("position").select(*columns).collect()]


def test_top_skills_and_their_slice(wh):
    top = serving.query_top_skills(wh, None, ["junior", "intern"], 15)
    assert in_order(top, "role_code", "seniority_level", "skill_slug", "skill_rank", "vacancy_count", "vacancy_share") == [
        ("bi_analyst", "junior", "sql", 1, 3, 0.75),
        ("bi_analyst", "junior", "python", 2, 1, 0.25),
        ("bi_analyst", "junior", "dbt", 3, 1, 0.25),
        ("data_engineer", "intern", "python", 1, 1, 1.0),
        ("data_engineer", "junior", "airflow", 1, 1, 1.0),
        ("data_engineer", "junior", "python", 2, 1, 1.0),
    ]
    assert in_order(reports.skill_options(wh), "skill_name", "is_default") == [
        ("Airflow", True), ("dbt", True), ("Python", True), ("SQL", False),
    ]
    assert rows(reports.leading_skills(wh, k=2), "tile_no", "skill_slug") == {(1, "sql"), (2, "python")}


def test_matrix_fills_missing_combinations(wh):
    assert rows(reports.role_skill_matrix(wh), "seniority_level", "skill_name", "role_code", "share_pct") == {
        ("junior", "SQL", "bi_analyst", 75.0), ("junior", "SQL", "data_engineer", 0.0),
        ("junior", "Python", "bi_analyst", 25.0), ("junior", "Python", "data_engineer", 100.0),
        ("junior", "dbt", "bi_analyst", 25.0), ("junior", "dbt", "data_engineer", 0.0),
        ("junior", "Airflow", "bi_analyst", 0.0), ("junior", "Airflow", "data_engineer", 100.0),
        ("intern", "Python", "bi_analyst", 0.0), ("intern", "Python", "data_engineer", 100.0),
    }


def test_skill_distribution(wh):
    got = rows(
        serving.query_skill_distribution(wh, seniority_levels=["junior"]),
        "role_code", "skill_slug", "skill_penetration_in_role", "role_share_of_skill", "required_share",
    )
    assert got == {
        ("bi_analyst", "sql", 0.75, 1.0, 0.6667), ("bi_analyst", "python", 0.25, 0.5, 0.0), ("bi_analyst", "dbt", 0.25, 1.0, 1.0),
        ("data_engineer", "python", 1.0, 0.5, 1.0), ("data_engineer", "airflow", 1.0, 1.0, 1.0),
    }


def test_trends_and_periods(wh):
    trends = reports.trends_for_skills(wh, skill_slugs=["sql"])
    assert {(r["month_start"].month, *r[1:]) for r in trends.select("month_start", "role_code", "vacancy_count", "vacancy_share").collect()} == {
        (1, "bi_analyst", 2, 1.0), (2, "bi_analyst", 1, 0.5), (1, "data_engineer", 1, 1.0),
    }
    assert in_order(reports.available_periods(wh), "period") == [("2025-01",), ("2025-02",)]
    assert in_order(serving.query_skill_trends(wh, role_code="bi_analyst"), "skill_slug") == [("sql",), ("python",), ("dbt",), ("sql",)]
    february = reports.filter_period(wh, "2025-02")
    assert rows(february, "role_code", "seniority_level", "skill_slug") == {
        ("bi_analyst", "junior", "sql"), ("data_engineer", "junior", "airflow"),
        ("data_engineer", "junior", "python"), ("data_engineer", "intern", "python"),
    }


PREMIUMS = {("dbt", 1, 2, 140.0, 95.0, 45.0, 0.4737), ("sql", 2, 1, 120.0, 90.0, 30.0, 0.3333), ("python", 1, 2, 100.0, 115.0, -15.0, -0.1304)}


def test_salary_premiums(wh):
    assert rows(marts.skill_salary_premium(wh).drop("role_code", "role_name", "seniority_level", "skill_name"), "*") == PREMIUMS
    assert in_order(serving.query_salary_premium(wh), "skill_slug") == [("dbt",), ("sql",), ("python",)]
    assert rows(reports.top_premiums(wh, limit=2), "rank", "skill_slug", "is_leader") == {(1, "dbt", True), (2, "sql", False)}
    assert rows(marts.premium_metric(wh), "*") == {
        ("bi_analyst", "dbt", 140.0, 95.0, 0.4737), ("bi_analyst", "sql", 120.0, 90.0, 0.3333), ("bi_analyst", "python", 100.0, 115.0, -0.1304),
        ("data_engineer", "python", 300.0, 500.0, -0.4), ("data_engineer", "sql", 500.0, 300.0, 0.6667),
    }


def test_approximate_premium_medians_are_observed_and_central(spark):
    salaries = [(7 * i) % 1009 for i in range(1, 400)]
    postings = [(i, 1, "junior", True, JANUARY, [1] if i % 3 else [2], s, "RUB") for i, s in enumerate(salaries, 1)]
    [row] = marts.approx_skill_salary_premium(warehouse(spark, postings)).filter("skill_slug = 'sql'").collect()
    for having, median in ((True, row["median_salary_with_skill"]), (False, row["median_salary_without_skill"])):
        side = sorted(p[6] for p in postings if (p[5] == [1]) == having)
        assert abs(side.index(median) - len(side) / 2) <= 1


def test_overview_and_entry_role(wh):
    overview = serving.query_junior_overview(wh)
    columns = ["role_code", "seniority_level", "total_vacancies", "salary_vacancies", "salary_coverage", "median_salary_mid", "average_salary_mid"]
    assert in_order(overview, *columns) == [
        ("data_engineer", "intern", 1, 1, 1.0, 300.0, 300.0),
        ("bi_analyst", "junior", 4, 3, 0.75, 100.0, 110.0),
        ("data_engineer", "junior", 1, 0, 0.0, None, None),
    ]
    assert rows(reports.top_entry_role(wh), "role_code", "total_vacancies") == {("bi_analyst", 4)}
    assert rows(marts.share_metric(wh), "*") == {("bi_analyst", 4, 3, 0.75), ("data_engineer", 3, 2, 0.6667)}


def test_market_summary(spark, wh):
    assert rows(reports.market_summary(wh), "*") == {(4, 6, "SQL", None, 2, 5)}
    assert rows(reports.market_summary(wh, "bi_analyst"), "*") == {(3, 3, "SQL", 45.0, 2, 4)}
    assert rows(reports.market_summary(Warehouse.empty(spark)), "*") == {(0, 0, None, None, 0, 0)}


def test_readiness(spark, wh):
    ready = rows(reports.readiness_report(wh), "*")
    assert ready == {
        ("roles", 2, "success"), ("top_skills", 7, "success"), ("skill_trends", 8, "success"), ("salary_premium", 3, "success"),
        ("junior_overview", 3, "success"), ("store_ready", None, "success"), ("marts_ready", None, "success"), ("data_present", None, "success"),
    }
    nothing = {r[0]: r[2] for r in rows(reports.readiness_report(Warehouse.empty(spark)), "*")}
    assert nothing["store_ready"] == "warning" and nothing["marts_ready"] == "success"


def test_export_layouts(wh):
    table = reports.report_tables(wh)["top_skills"].collect()
    assert [r[5] for r in table] == ["75.0%", "25.0%", "25.0%", "100.0%", "100.0%", "100.0%"]
    assert {r["layout"] for r in reports.report_tables_long(wh).collect()} == {"top_skills", "salary", "junior", "trends"}
