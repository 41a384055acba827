"""Approximate median variants keep the exact marts' rows and counts."""

import os

from skillgrid.plans import marts
from skillgrid.sources.warehouse import Warehouse

KEY = ["role_code", "seniority_level"]


def test_approx_overview_matches_exact_except_medians(spark, data_dir):
    wh = Warehouse.read(spark, os.path.join(data_dir, "odd"))
    exact = {tuple(r[k] for k in KEY): r for r in marts.junior_roles_overview(wh).collect()}
    approx = {tuple(r[k] for k in KEY): r for r in marts.approx_junior_salary_median(wh).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        other = approx[key]
        for column in ("total_vacancies", "salary_vacancies", "salary_coverage", "average_salary_mid"):
            assert row[column] == other[column]
        assert (row["median_salary_mid"] is None) == (other["median_salary_mid"] is None)


def test_approx_premium_has_exact_rows_and_counts(spark, data_dir):
    wh = Warehouse.read(spark, os.path.join(data_dir, "odd"))
    cols = KEY + ["skill_slug", "vacancies_with_skill", "vacancies_without_skill"]
    exact = sorted(map(tuple, marts.skill_salary_premium(wh).select(cols).collect()))
    approx = sorted(map(tuple, marts.approx_skill_salary_premium(wh).select(cols).collect()))
    assert exact == approx
