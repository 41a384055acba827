"""The order in which a newcomer to a role should learn skills.

A posting opens up once all its required skills are known.  For every role the
skills are taken greedily: each step adds the skill that newly opens up the
most postings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions import numeric as N
from skillgrid.plans.marts import active_postings, posting_skills
from skillgrid.sources.warehouse import Warehouse


def required_skill_sets(wh: Warehouse, levels: tuple[str, ...]) -> DataFrame:
    """role_code, the sorted required skills of a posting, and how many active postings ask for exactly these."""
    active = active_postings(wh).filter(F.col("seniority_level").isin(*levels)).select("id", "role_code")
    required = posting_skills(wh, active).filter("required")
    sets = required.groupBy("vacancy_id", "role_code").agg(F.sort_array(F.collect_set("skill_slug")).alias("skills"))
    return sets.groupBy("role_code", "skills").agg(F.count(F.lit(1)).alias("postings"))


def greedy_cover(sets: list[list[str]], postings: np.ndarray) -> list[tuple[str, int]]:
    """The skills in learning order, each with the postings covered so far.

    Ties go to the skill that more uncovered postings ask for, then to the
    first in binary order.
    """
    skills = sorted({s for skills in sets for s in skills}, key=lambda s: s.encode("utf-8"))
    place = {s: i for i, s in enumerate(skills)}
    missing = np.zeros((len(sets), len(skills)), bool)
    for row, chosen in enumerate(sets):
        missing[row, [place[s] for s in chosen]] = True
    path, covered = [], 0
    while missing.any():
        opened = postings @ (missing & (missing.sum(axis=1) == 1)[:, None])
        wanted = postings @ missing
        best = max(range(len(skills)), key=lambda i: (opened[i], wanted[i], -i))
        missing[:, best] = False
        covered += int(opened[best])
        path.append((skills[best], covered))
    return path


def _path_of_role(sets: pd.DataFrame) -> pd.DataFrame:
    path = greedy_cover([list(s) for s in sets["skills"]], sets["postings"].to_numpy(np.int64))
    steps = pd.DataFrame(path, columns=["skill_slug", "postings_covered"])
    return steps.assign(role_code=sets["role_code"].iloc[0], step=range(1, len(steps) + 1), total=int(sets["postings"].sum()))


def skill_learning_path(wh: Warehouse, levels: tuple[str, ...] = ("junior", "intern")) -> DataFrame:
    """One row per role and step: the skill to learn next and the postings open to whoever knows all so far.

    Postings shrink to counted distinct skill sets before a role's rows meet in
    one task.  Their number depends on the skill catalogue, not on how many
    postings a role has.
    """
    paths = required_skill_sets(wh, levels).groupBy("role_code").applyInPandas(
        _path_of_role, "role_code string, step bigint, skill_slug string, postings_covered bigint, total bigint"
    )
    return paths.select(
        "role_code", "step", "skill_slug", "postings_covered", N.share("postings_covered", "total").alias("coverage")
    )
