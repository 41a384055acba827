"""Enforcing rules, refreshing from crawl files and reparsing (all rows are made up for the tests)."""

from datetime import datetime, timedelta

import pytest
from skillgrid.operators.enforce import enforce_rules
from skillgrid.plans.refresh import refresh_from_crawls
from skillgrid.plans.reparse import reparse_stored_payloads
from skillgrid.sources.warehouse import Warehouse

from tests.test_merge import seeded

RUN = datetime(2025, 6, 1)


def posting(i, key, role=1, day=0, **changes):
    row = dict(id=i, source_name="hh_ru", source_vacancy_id=key, role_id=role, title="Data Analyst", company_name="C", city=None,
               country="RU", seniority_level="junior", employment_type="full_time", work_format="office", description_text="We use Git",
               vacancy_url=None, published_at=None, collected_at=RUN + timedelta(days=day), is_active=True, created_at=RUN, updated_at=RUN)
    return tuple((row | changes).values())


def payload(i, posting_id, text, day=0):
    return (i, posting_id, "hh_ru", None, text, "old", 200, None, RUN + timedelta(days=day), RUN)


def warehouse(spark, **tables) -> Warehouse:
    wh = seeded(spark)
    return wh.with_tables(**{name: spark.createDataFrame(rows, getattr(wh, name).schema) for name, rows in tables.items()})


# --- refresh -----------------------------------------------------------------------------

def write(root, name, text):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def analyst(i, skill):
    return f'{{"id": "{i}", "title": "Junior Data Analyst", "company": "C", "skills": ["{skill}"]}}'


@pytest.fixture
def crawl_files(tmp_path):
    write(tmp_path, "hh_ru/2025-05-01/a.json", f'[{analyst(1, "SQL")}, {analyst(2, "SQL")}]')
    write(tmp_path, "manual/2025-05-02/b.json", f'{{"items": [{analyst(1, "Python")}]}}')
    write(tmp_path, "superjob/2025-05-02/c.jsonl", f'{analyst(5, "SQL")}\r\n{{"id": \r\n{analyst(6, "SQL")}\r\n')
    write(tmp_path, "manual/2025-05-03/broken.json", '[{"id": 1}')
    write(tmp_path, "elsewhere/d.jsonl", analyst(9, "SQL"))
    return str(tmp_path)


# --- stored payloads -----------------------------------------------------------------------

def test_reparsing_reports_and_applies_what_changed(spark):
    same = '{"id": "a", "title": "Junior Data Analyst", "company": "C", "employment": "full_time", "format": "office", "skills": ["SQL"]}'
    wh = warehouse(
        spark,
        vacancies=[posting(1, "a"), posting(2, "b"), posting(3, "c"), posting(4, "d", work_format="remote")],
        vacancy_skills=[(1, 1, True, "manual", RUN), (2, 1, True, "manual", RUN), (3, 1, True, "manual", RUN)],
        raw_source_metadata=[
            payload(1, 1, '{"id": "a", "title": "Senior Data Engineer", "company": "C"}'), payload(2, 1, same, day=1),
            payload(3, 2, '{"title": "no id"}'), payload(4, 3, "[1]"), payload(5, 99, same),
            payload(6, 4, '{"company": "C",  "id": "d", "title": "Data Scientist", "employment": "full_time", "format": "remote", "body": "SQL"}'),
        ],
    )
    result = reparse_stored_payloads(wh, RUN)
    assert {r.vacancy_id: (r.role_code, r.skills, r.changed_fields) for r in result.changes.collect()} == {
        1: ("data_analyst", ["git", "sql"], ["skills"]),  # Git is in the stored description
        4: ("data_scientist", ["sql"], ["role_code", "seniority_level", "skills"]),
    }
    after = result.warehouse
    role = {r.id: r.role_code for r in after.job_roles.collect()}
    slug = {r.id: r.skill_slug for r in after.skill_catalog.collect()}
    assert {r.id: (role[r.role_id], r.seniority_level) for r in after.vacancies.collect()} == {
        1: ("data_analyst", "junior"), 2: ("data_analyst", "junior"), 3: ("data_analyst", "junior"), 4: ("data_scientist", "unknown"),
    }
    assert {(r.vacancy_id, slug[r.skill_id]) for r in after.vacancy_skills.collect()} == {
        (1, "git"), (1, "sql"), (2, "sql"), (3, "sql"), (4, "sql"),
    }
    assert {r.id for r in after.raw_source_metadata.collect() if r.parser_version != "old"} == {2, 6}
