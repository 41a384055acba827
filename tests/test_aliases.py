"""Suggested aliases against a comparison of all wordings (records are made up for the tests)."""

import json
import random

import pytest

from skillgrid.operators.normalize import unclassified_titles, unmatched_skill_terms
from skillgrid.plans.aliases import suggest_aliases, wordings
from tests.test_market import feed


def grams(term):
    padded = f" {term} "
    return {padded[i:i + 3] for i in range(len(padded) - 2)}


@pytest.mark.parametrize("least", [0.3, 0.6])
def test_suggestions_equal_a_comparison_of_all_wordings(spark, least):
    draw = random.Random(8)

    def misspelt(word):
        at = draw.randrange(len(word))
        return draw.choice([word, word.upper(), word[:at] + word[at + 1:], word[:at] + "ъ" + word[at:]])

    records = []
    for i in range(250):
        title = misspelt(draw.choice(["data analyst", "data scientist", "ml engineer", "product analyst", "driver"]))
        skills = [misspelt(draw.choice(["python", "pandas", "airflow", "power bi", "sql", "r"])) for _ in range(3)]
        record = {"id": draw.choice([i, i, i, None]), "title": title, "company": "C", "skills": skills}
        records.append(("hh_ru", 0, json.dumps(record)))
    crawled = feed(spark, records).cache()
    found = wordings(crawled).collect()
    missed = {(r.kind, r.term): r.records for r in found if r.code is None}
    assert missed == {("role", r.title): r.records for r in unclassified_titles(crawled).collect()} | {
        ("skill", r.term): r.records for r in unmatched_skill_terms(crawled).collect() if r.term
    }
    expected = {}
    for (kind, term), count in missed.items():
        alike = []
        for k in found:
            if k.kind == kind and k.code is not None:
                a, b = grams(term), grams(k.term)
                alike.append((-len(a & b) / len(a | b), -k.records, k.term.encode(), k.term, k.code))
        best = min(alike)
        if -best[0] >= least:
            expected[kind, term] = (count, best[3], best[4], -best[0])
    got = {(r.kind, r.term): tuple(r)[2:] for r in suggest_aliases(crawled, least).collect()}
    assert got == expected and len({kind for kind, _ in got}) == 2
    assert suggest_aliases(crawled.limit(0)).count() == 0
