"""The salary model (postings are made up for the tests)."""

import os
import random

import pytest

from skillgrid.plans import salary_model
from skillgrid.sources.warehouse import Warehouse
from tests.test_careers import SLUGS, postings


def test_estimates_follow_role_and_level(spark):
    draw = random.Random(6)
    pay = {(1, "junior"): 100_000, (1, "senior"): 200_000, (2, "junior"): 130_000, (2, "senior"): 260_000}
    rows = []
    for i in range(400):
        role, level = draw.choice(sorted(pay))
        rows.append((i, role, level, True, draw.choice(["Omsk", None]), draw.sample(SLUGS, 2), [], round(pay[role, level] * draw.lognormvariate(0, 0.1))))
    unpaid = [(1000 + n, role, level, True, "Perm", [], [], None) for n, (role, level) in enumerate(sorted(pay))]
    wh = postings(spark, rows + unpaid)
    trained = salary_model.train(wh)
    got = {r.vacancy_id: r.estimated_salary_mid for r in salary_model.estimate_missing(wh, trained.model).collect()}
    assert got == {1000 + n: pytest.approx(pay[cell], rel=0.06) for n, cell in enumerate(sorted(pay))}
    assert trained.holdout_rmse < 1.05 * trained.baseline_rmse


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_the_model_beats_the_mean_of_each_role_and_level(spark, data_dir, size):
    trained = salary_model.train(Warehouse.read(spark, os.path.join(data_dir, size)))
    assert trained.holdout_rmse < trained.baseline_rmse
