"""The marts against their plain-SQL definitions, evaluated by DuckDB on the same tables."""

import math
import os
from pathlib import Path

import duckdb
import pytest

from skillgrid import jobs
from skillgrid.plans import marts
from skillgrid.sources.warehouse import Warehouse

SQL_DIR = Path(marts.__file__).parent
QUERIES = sorted(path.stem for path in SQL_DIR.glob("*.sql"))


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    result = con.execute(sql)
    return [d[0] for d in result.description], [_norm(r) for r in result.fetchall()]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql(spark, data_dir, folder_name, query):
    folder = os.path.join(data_dir, folder_name)
    df = getattr(jobs, query)(spark, folder)
    got = sorted(map(repr, (_norm(r) for r in df.collect())))
    columns, rows = _duck(folder, (SQL_DIR / f"{query}.sql").read_text())
    assert df.columns == columns
    assert got == sorted(map(repr, rows))


def test_top_skill_ranks_have_no_ties(spark, data_dir):
    df = marts.top_skills_by_role(Warehouse.read(spark, os.path.join(data_dir, "sf0.001")))
    per_cell = df.groupBy("role_code", "seniority_level").agg({"skill_rank": "max", "*": "count"}).collect()
    for row in per_cell:
        assert row["max(skill_rank)"] == row["count(1)"]


def test_premium_sides_add_up(spark, data_dir):
    wh = Warehouse.read(spark, os.path.join(data_dir, "sf0.001"))
    premium = marts.skill_salary_premium(wh).collect()
    observations = marts.comparable_salaries(wh).join(
        marts.active_postings(wh).withColumnRenamed("id", "vacancy_id"), "vacancy_id"
    )
    per_cell = {
        (r["role_code"], r["seniority_level"]): r["count"]
        for r in observations.groupBy("role_code", "seniority_level").count().collect()
    }
    for row in premium:
        assert row["vacancies_with_skill"] + row["vacancies_without_skill"] == per_cell[
            (row["role_code"], row["seniority_level"])
        ]
