"""Merge semantics on a small warehouse and batches built here (all rows are made up for the tests)."""

from datetime import datetime

from pyspark.sql import functions as F

from skillgrid.operators import merge as M
from skillgrid.operators.normalize import normalize_postings
from skillgrid.sources.warehouse import Warehouse

from tests.test_normalize import counted, make_feed, plan_of

RUN = datetime(2025, 6, 1, 0, 0)
RUN2 = datetime(2025, 6, 2, 0, 0)


def seeded(spark) -> Warehouse:
    wh = Warehouse.empty(spark)
    roles = spark.createDataFrame(
        [(1, "data_analyst", "Data Analyst", "analytics", RUN), (2, "intern_analyst", "Intern Analyst", "analytics", RUN)],
        wh.job_roles.schema,
    )
    skills = spark.createDataFrame([(1, "SQL", "sql", "database", False, RUN)], wh.skill_catalog.schema)
    return wh.with_tables(job_roles=roles, skill_catalog=skills)


def batch(spark, payloads):
    return normalize_postings(make_feed(spark, payloads))


def test_last_record_wins_and_counts(spark):
    first = {"id": "1", "title": "Data Analyst", "company": "A", "salary_from": 100, "skills": ["SQL", "Python"]}
    second = {"id": "1", "title": "Data Analyst", "company": "B"}
    other = {"id": "2", "title": "Junior Data Analyst", "company": "C", "salary_to": 50}
    merged = M.merge_batch(seeded(spark), batch(spark, [first, second, other]), RUN)
    wh = merged.warehouse
    vac = {r["source_vacancy_id"]: r for r in wh.vacancies.collect()}
    assert set(vac) == {"1", "2"}
    assert vac["1"]["company_name"] == "B" and vac["1"]["is_active"]
    salaries = wh.salary_info.collect()
    assert [r["vacancy_id"] for r in salaries] == [vac["2"]["id"]]
    links = wh.vacancy_skills.collect()
    assert links == []  # the last record of posting 1 lists no skills
    skills = {r["skill_slug"]: r for r in wh.skill_catalog.collect()}
    assert skills["sql"]["is_active"] is False  # an existing skill keeps its flag
    roles = {r["role_code"]: r["id"] for r in wh.job_roles.collect()}
    assert roles["data_analyst"] == 1 and roles["intern_analyst"] == 2


def test_reload_changes_only_timestamps(spark):
    payloads = [
        {"id": "1", "title": "Data Analyst", "company": "A", "salary_from": 100, "skills": ["SQL"]},
        {"id": "2", "title": "Product Analyst", "company": "B", "description": "pandas and git"},
    ]
    once = M.merge_batch(seeded(spark), batch(spark, payloads), RUN).warehouse
    twice = M.merge_batch(once, batch(spark, payloads), RUN2).warehouse

    def business(df, drop):
        return sorted(map(tuple, df.drop(*drop).collect()))

    assert business(once.vacancies, ["updated_at"]) == business(twice.vacancies, ["updated_at"])
    assert business(once.salary_info, []) == business(twice.salary_info, [])
    assert business(once.vacancy_skills, ["created_at"]) == business(twice.vacancy_skills, ["created_at"])
    assert business(once.raw_source_metadata, []) == business(twice.raw_source_metadata, [])


def test_reload_without_salary_or_skills_removes_them(spark):
    with_all = {"id": "1", "title": "Data Analyst", "company": "A", "salary_from": 100, "skills": ["SQL"]}
    bare = {"id": "1", "title": "Data Analyst", "company": "A"}
    once = M.merge_batch(seeded(spark), batch(spark, [with_all]), RUN).warehouse
    assert once.salary_info.count() == 1 and once.vacancy_skills.count() == 1
    again = M.merge_batch(once, batch(spark, [bare]), RUN2).warehouse
    assert again.salary_info.count() == 0 and again.vacancy_skills.count() == 0
    assert again.vacancies.count() == 1


def test_two_batches_equal_their_concatenation(spark):
    a = [{"id": "1", "title": "Data Analyst", "company": "A", "skills": "SQL"}]
    b = [{"id": "1", "title": "Data Scientist", "company": "A2"}, {"id": "3", "title": "ML Engineer", "company": "Z"}]
    feed_ab = make_feed(spark, a + b)
    in_turn = M.merge_batch(
        M.merge_batch(seeded(spark), batch(spark, a), RUN).warehouse, batch(spark, b), RUN
    ).warehouse
    together = M.merge_batch(seeded(spark), normalize_postings(feed_ab), RUN).warehouse
    cols = ["source_vacancy_id", "title", "company_name", "role_id"]
    assert sorted(map(tuple, in_turn.vacancies.select(cols).collect())) == sorted(
        map(tuple, together.vacancies.select(cols).collect())
    )


def test_insert_if_absent_and_change_detection(spark):
    wh = M.merge_batch(seeded(spark), batch(spark, [{"id": "1", "title": "Data Analyst", "company": "A"}]), RUN).warehouse
    fresh = batch(spark, [
        {"id": "1", "company": "A", "title": "Data Analyst"},
        {"id": "2", "title": "Data Analyst", "company": "B"},
    ])
    inserted = M.insert_if_absent(wh.vacancies, wh.job_roles, fresh).collect()
    assert [r["source_vacancy_id"] for r in inserted] == ["2"]
    change = {r["source_vacancy_id"]: r["change"] for r in M.detect_changed_payloads(wh.vacancies, wh.raw_source_metadata, fresh).collect()}
    assert change == {"1": "unchanged", "2": "new"}


def test_delete_cascade_and_refusals(spark):
    wh = M.merge_batch(seeded(spark), batch(spark, [{"id": "1", "title": "Data Analyst", "company": "A", "salary_to": 5, "skills": ["SQL"]}]), RUN).warehouse
    gone = M.delete_postings(wh, wh.vacancies)
    assert gone.vacancies.count() == 0 and gone.salary_info.count() == 0 and gone.vacancy_skills.count() == 0
    kept, refused = M.delete_dimensions(wh, wh.job_roles.filter(F.col("id") == 1), wh.skill_catalog)
    assert {r["table_name"] for r in refused.collect()} == {"job_roles", "skill_catalog"}
    assert kept.job_roles.count() == wh.job_roles.count()


def test_change_detection_computes_its_batch_once(spark):
    fresh, count = counted(spark, batch(spark, [{"id": i, "title": "Data Analyst", "company": "A"} for i in range(4)]), "raw_payload")
    wh = seeded(spark)
    assert M.detect_changed_payloads(wh.vacancies, wh.raw_source_metadata, fresh).count() == 4 and count.value == 4


def test_payloads_find_their_postings_in_one_join(spark):
    wh = M.merge_batch(seeded(spark), batch(spark, [{"id": "1", "title": "Data Analyst", "company": "A"}]), RUN).warehouse
    again = batch(spark, [{"id": "1", "title": "Data Analyst", "company": "B"}])
    after = M.upsert_raw_payloads(wh.raw_source_metadata, wh.vacancies, again, RUN2)
    assert [(r["source_vacancy_id"], '"B"' in r["source_payload"]) for r in after.collect()] == [("1", True)]
    assert "LeftSemi" not in plan_of(after)
