"""Learning paths, posting histories and city premiums (all postings are made up for the tests)."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby

import numpy as np
import pytest

from skillgrid.operators.normalize import normalize_postings
from skillgrid.plans import marts
from skillgrid.plans.history import posting_history
from skillgrid.plans.learning_path import greedy_cover, skill_learning_path
from skillgrid.sources.warehouse import Warehouse

from tests.test_normalize import counted

RUN = datetime(2025, 6, 1)
SLUGS = ["sql", "python", "excel", "bi", "pandas"]


def postings(spark, rows) -> Warehouse:
    """A warehouse of (id, role id, level, active, city, required skills, optional skills, salary)."""
    wh = Warehouse.empty(spark)
    made = {name: [] for name in ("vacancies", "vacancy_skills", "salary_info")}
    for i, role, level, active, city, required, optional, salary in rows:
        made["vacancies"].append(
            (i, "hh_ru", str(i), role, "t", "c", city, "RU", level, "unknown", "unknown", None, None, None, RUN, active, RUN, RUN)
        )
        made["vacancy_skills"] += [(i, SLUGS.index(s), s in required, "manual", RUN) for s in [*required, *optional]]
        if salary is not None:
            made["salary_info"].append((i, Decimal(salary), None, "RUB", "gross", "month", None, RUN))
    tables = {name: spark.createDataFrame(data, getattr(wh, name).schema) for name, data in made.items()}
    return wh.with_tables(
        job_roles=spark.createDataFrame([(1, "analyst", "A", "data", RUN), (2, "engineer", "E", "data", RUN)], wh.job_roles.schema),
        skill_catalog=spark.createDataFrame([(i, s.upper(), s, None, True, RUN) for i, s in enumerate(SLUGS)], wh.skill_catalog.schema),
        **tables,
    )


def greedy_search(wanted: list[set[str]]) -> list[tuple[str, int]]:
    """Try every skill at every step."""
    known, path = set(), []
    while any(s - known for s in wanted):
        rest = [s for s in wanted if s - known]
        options = sorted(set().union(*rest) - known)
        best = max(options, key=lambda s: (sum(w <= known | {s} for w in rest), sum(s in w for w in rest), [-ord(c) for c in s]))
        known.add(best)
        path.append((best, sum(w <= known for w in wanted)))
    return path


@pytest.mark.parametrize("seed", range(30))
def test_each_step_is_the_best_one(seed):
    draw = random.Random(seed)
    wanted = [set(draw.sample(SLUGS, draw.randint(1, 4))) for _ in range(draw.randint(1, 12))]
    counts = Counter(tuple(sorted(s)) for s in wanted)
    assert greedy_cover([list(s) for s in counts], np.array([*counts.values()])) == greedy_search(wanted)


def test_learning_path_counts_required_skills_of_active_junior_postings(spark):
    wh = postings(spark, [
        (1, 1, "junior", True, None, ["sql"], ["python"], None),
        (2, 1, "intern", True, None, ["sql", "sql", "excel"], [], None),
        (3, 1, "junior", True, None, ["python", "bi"], [], None),
        (4, 1, "senior", True, None, ["pandas"], [], None),
        (5, 1, "junior", False, None, ["pandas"], [], None),
        (6, 1, "junior", True, None, [], ["pandas"], None),
        (7, 9, "junior", True, None, ["pandas"], [], None),
    ])
    path = [tuple(r) for r in skill_learning_path(wh).orderBy("role_code", "step").collect()]
    assert path == [
        ("analyst", 1, "sql", 1, 0.3333), ("analyst", 2, "excel", 2, 0.6667), ("analyst", 3, "bi", 2, 0.6667), ("analyst", 4, "python", 3, 1.0),
    ]
    assert skill_learning_path(Warehouse.empty(spark)).count() == 0


def test_cities_have_their_own_premiums(spark):
    rows = [(i, 1, level, True, city, skills, [], pay) for i, (level, city, skills, pay) in enumerate([
        ("junior", "Omsk", ["sql"], 300), ("senior", "Omsk", ["sql"], 500), ("junior", "Omsk", [], 200),
        ("junior", None, ["sql"], 90), ("junior", None, [], 100), ("junior", "omsk", ["sql"], 1),
    ])]
    got = {(r.city, r.skill_slug): (r.vacancies_with_skill, r.vacancies_without_skill, r.salary_premium_abs, r.salary_premium_pct)
           for r in marts.skill_premium_by_city(postings(spark, rows)).collect()}
    assert got == {("Omsk", "sql"): (2, 1, 200.0, 1.0), (None, "sql"): (1, 1, -10.0, -0.1)}


# --- histories -----------------------------------------------------------------------

def crawls(spark, records):
    """Records of (id, title, salary, minutes after the first crawl, row number) as a feed."""
    rows = [
        (f"{minute:05d}.json", n, "array", "hh_ru", RUN + timedelta(minutes=minute),
         f'{{"id": "{i}", "company": "C", "title": "{title}", "salary_from": {pay}, "url": "https://a/{minute}"}}')
        for i, title, pay, minute, n in records
    ]
    return normalize_postings(spark.createDataFrame(
        rows, "file_name string, row_no bigint, file_layout string, source_name string, collected_at timestamp, payload string"))


def test_returning_to_an_earlier_state_is_a_new_version(spark):
    history = posting_history(crawls(spark, [
        ("1", "Analyst", 5, 0, 1), ("1", "Analyst", 5, 1, 1), ("1", "analyst", 5, 2, 1), ("1", "Analyst", 5, 3, 1), ("1", "Analyst", 6, 3, 2),
        ("2", "Analyst", 6, 3, 3),
    ]))
    at = [RUN + timedelta(minutes=m) for m in range(4)]
    got = [(r.source_vacancy_id, r.version, r.valid_from, r.valid_to, r.records, r.title) for r in history.collect()]
    assert sorted(got, key=lambda r: r[:2]) == [
        ("1", 1, at[0], at[2], 2, "Analyst"), ("1", 2, at[2], at[3], 1, "analyst"), ("1", 3, at[3], at[3], 1, "Analyst"),
        ("1", 4, at[3], None, 1, "Analyst"), ("2", 1, at[3], None, 1, "Analyst"),
    ]


def test_a_long_history_spreads_over_partitions(spark):
    draw = random.Random(2)
    records = [("hot", draw.choice("AB"), 1, minute, 1) for minute in range(400)] + [(str(i), "A", 1, i, 2) for i in range(40)]
    expected = [len(list(run)) for _, run in groupby(r[1] for r in records[:400])]
    history = posting_history(crawls(spark, records), partitions=7).orderBy("version").collect()
    assert [r.records for r in history if r.source_vacancy_id == "hot"] == expected
    assert [r.version for r in history if r.source_vacancy_id == "hot"] == list(range(1, len(expected) + 1))
    assert sum(r.records for r in history) == len(records)
    assert posting_history(crawls(spark, records[:1]).limit(0)).count() == 0


def test_records_of_a_history_are_computed_once(spark):
    postings, count = counted(spark, crawls(spark, [("1", "A", 1, minute, 1) for minute in range(5)]), "title")
    assert posting_history(postings).count() == 1 and count.value == 5
