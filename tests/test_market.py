"""Crawl health, lifetimes, openings, skill bundles and adjusted premiums (all rows are made up for the tests)."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from skillgrid.plans import bundles, crawls, openings, salary_effects
from skillgrid.sources.warehouse import Warehouse
from tests.test_careers import RUN, SLUGS, postings

FEED = "file_name string, row_no bigint, file_layout string, source_name string, collected_at timestamp, payload string"


def feed(spark, records):
    """Records of (source, days after the first crawl, payload)."""
    rows = [(f"{n:05d}.json", 1, "array", source, RUN + timedelta(days=day), payload) for n, (source, day, payload) in enumerate(records)]
    return spark.createDataFrame(rows, FEED)


def test_a_field_that_falls_raises_an_alert(spark):
    full, bare = '{"title": "Analyst", "city": "Omsk"}', '{"title": "Analyst"}'
    crawled = []
    for day, with_city in [(0, 10), (1, 8), (5, 9), (6, 7), (7, 5)]:
        crawled += [("hh_ru", day, full)] * with_city + [("hh_ru", day, bare)] * (10 - with_city)
    crawled += [("other", 7, full), ("other", 7, "[1]"), ("other", 7, None)]
    health = crawls.crawl_health(feed(spark, crawled))
    assert health.count() == 6 * 19
    got = {(r.source_name, r.day): r[3:] for r in health.filter("field = 'city'").collect()}
    day = lambda n: date(2025, 6, 1) + timedelta(days=n)
    assert got == {
        ("hh_ru", day(0)): (10, 1.0, None, False),
        ("hh_ru", day(1)): (10, 0.8, None, False),
        ("hh_ru", day(5)): (10, 0.9, None, False),
        ("hh_ru", day(6)): (10, 0.7, 0.9, False),  # a drop of exactly 0.2
        ("hh_ru", day(7)): (10, 0.5, 0.8, True),
        ("other", day(7)): (3, 0.3333, None, False),
    }


def test_lifetimes_count_open_postings_as_at_risk(spark):
    def seen(i, *days, title="Data Analyst"):
        return [("hh_ru", d, f'{{"id": "{i}", "company": "C", "title": "{title}"}}') for d in days]

    crawled = [*seen(1, 0), *seen(2, 0, 4, 10), *seen(3, 0, 10), *seen(4, 0, 60), *seen(5, 69, 74), *seen(6, 70), ("hh_ru", 100, "broken")]
    got = [tuple(r) for r in crawls.posting_lifetimes(feed(spark, crawled)).orderBy("day").collect()]
    # 5 and 6 are open: day 100 is not more than 30 days after their last record.
    assert [r[:4] for r in got] == [("data_analyst", 0, 6, 1), ("data_analyst", 10, 3, 2), ("data_analyst", 60, 1, 1)]
    assert [r[4] for r in got] == pytest.approx([5 / 6, 5 / 6 / 3, 0])
    assert crawls.posting_lifetimes(feed(spark, crawled).limit(0)).count() == 0


def chained(adverts, gap):
    """The openings found by walking through the sorted adverts."""
    found = []
    for key, seen, i, source in sorted(adverts):
        if not found or found[-1]["key"] != key or seen - found[-1]["seen"][-1] > gap:
            found.append({"key": key, "seen": [], "ids": [], "sources": set()})
        found[-1]["seen"].append(seen)
        found[-1]["ids"].append(i)
        found[-1]["sources"].add(source)
    return {(o["ids"][-1], len(o["ids"]), tuple(sorted(o["sources"])), o["seen"][0], o["seen"][-1]) for o in found}


@pytest.mark.parametrize("gap", [timedelta(0), timedelta(hours=7), timedelta(days=30)])
def test_openings_equal_a_walk_through_sorted_adverts(spark, gap):
    draw = random.Random(5)
    rows, adverts = [], []
    for i in range(300):
        title = draw.choice(["Data  Analyst", "data analyst ", "ENGINEER"])
        city = draw.choice(["Omsk", " OMSK", None])
        source = draw.choice(["hh_ru", "superjob"])
        seen = datetime(1969, 12, 1) + timedelta(hours=draw.choice([draw.randrange(24 * 400), 24 * 31]))
        published = draw.choice([seen, None])
        collected = RUN if published else seen
        rows.append((i, source, str(i), 1, title, "Acme", city, "RU", "junior", "", "", None, None, published, collected, True, RUN, RUN))
        adverts.append(((title.strip().lower().replace("  ", " "), (city or "").strip().lower()), seen, i, source))
    rows.append((999, *rows[0][1:15], False, RUN, RUN))
    vacancies = spark.createDataFrame(rows, Warehouse.empty(spark).vacancies.schema)
    found, members = openings.openings_by_posting(vacancies, gap)
    assert {(r.id, r.postings, tuple(r.sources), r.first_seen, r.last_seen) for r in found.collect()} == chained(adverts, gap)
    sizes = Counter(r.opening_id for r in members.collect())
    assert sizes == {r.id: r.postings for r in found.collect()}


def test_bundles_are_the_largest_sets_of_their_postings(spark):
    draw = random.Random(3)
    held = [set(draw.sample(SLUGS, draw.randint(0, 4))) for _ in range(60)]
    held = [s | {"pandas"} if "python" in s else s for s in held]
    rows = [(i, 1, "junior", True, None, sorted(s), sorted(s)[:1], None) for i, s in enumerate(held)]
    rows += [(100, 2, "junior", True, None, [], [], None), (101, 1, "junior", False, None, ["sql", "excel"], [], None)]
    expected = {}
    every = [set(c) for size in range(2, 6) for c in combinations(sorted(SLUGS), size)]
    count = lambda s: sum(s <= h for h in held)
    for s in every:
        if count(s) >= 6 and not any(s < t and count(t) == count(s) for t in every):
            chance = math.prod(count({one}) / 60 for one in s)
            expected["|".join(sorted(s))] = (count(s), pytest.approx(count(s) / 60, abs=5e-5), pytest.approx(count(s) / 60 / chance))
    got = {r.skills: (r.postings, r.share, r.lift) for r in bundles.skill_bundles(postings(spark, rows), 0.1).collect()}
    assert got == expected and "python|sql" not in got
    assert bundles.skill_bundles(Warehouse.empty(spark)).count() == 0


def test_adjusted_premiums_solve_the_whole_regression(spark):
    draw = random.Random(4)
    rows = [
        (i, draw.choice([1, 2]), draw.choice(["junior", "senior", None]), True, draw.choice(["Omsk", "Perm", "omsk", None]),
         draw.sample(SLUGS, draw.randint(0, 3)), [], draw.choice([None, -5, 100, 250, 900]))
        for i in range(80)
    ]
    paid = [r for r in rows if (r[7] or 0) > 0]
    terms = sorted({(k, r[k]) for r in paid for k in (1, 2, 4)} | {(5, s) for r in paid for s in r[5]}, key=repr)
    x = np.array([[1.0] + [float(v in r[5] if k == 5 else r[k] == v) for k, v in terms] for r in paid])
    penalty = np.diag([0.0] + [1.0] * len(terms))
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ np.log([float(r[7]) for r in paid]))[1:]
    expected = {v: (sum(v in r[5] for r in paid), pytest.approx(math.expm1(e))) for (k, v), e in zip(terms, effects) if k == 5}
    got = salary_effects.adjusted_skill_premium(postings(spark, rows)).collect()
    assert {r.skill_slug: (r.observations, r.premium) for r in got} == expected
    assert salary_effects.adjusted_skill_premium(Warehouse.empty(spark)).count() == 0
