"""What each skill adds to the salary, with role, seniority, city and the other skills held equal.

The natural logarithm of a salary is a constant plus one effect for each of
its posting's role, seniority level, city and skills.  The effects minimise the
squared errors plus the squared effects, the constant apart (ridge regression).

There may be very many cities, and each posting has one.  So every city's
effect follows from the others', and can be taken out of the equations city by
city on the cluster.  What remains has one equation for each role, level and
skill, which are short lists, and is solved directly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.plans.marts import active_postings, comparable_salaries, skill_sets
from skillgrid.session import materialize
from skillgrid.sources.warehouse import Warehouse

CONSTANT = "constant"
SKILL = "skill="


def salary_profiles(wh: Warehouse) -> DataFrame:
    """City, terms (constant, role, level, skills) and the number and summed log salaries of equal postings."""
    postings = active_postings(wh, "city").withColumnRenamed("id", "vacancy_id")
    observed = comparable_salaries(wh).filter("salary_mid > 0").join(postings, "vacancy_id").join(skill_sets(wh), "vacancy_id", "left")

    def term(kind: str, column: str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{kind}="), column), F.lit(kind))

    skills = F.transform(F.coalesce("skills", F.array().cast("array<string>")), lambda s: F.concat(F.lit(SKILL), s))
    fixed = F.array(F.lit(CONSTANT), term("role", "role_code"), term("level", "seniority_level"))
    return (
        observed.groupBy("city", F.concat(fixed, skills).alias("terms"))
        .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.log(F.col("salary_mid").cast("double"))).alias("y"))
    )


def _pairs(rows: DataFrame, terms: str, *kept: Column | str) -> DataFrame:
    return rows.select(terms, *kept, F.explode(terms).alias("a")).select("a", *kept, F.explode(terms).alias("b"))


def adjusted_skill_premium(wh: Warehouse) -> DataFrame:
    """One row per skill of a posting with a comparable salary: observations, and the premium as a fraction."""
    spark = wh.vacancies.sparkSession
    profiles = materialize(salary_profiles(wh), "salary-profiles")
    together = _pairs(profiles, "terms", "n", "y").groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))

    # Each city's share in the equations: the terms of its postings, weighted by how often they occur there.
    constant = F.col("a") == CONSTANT
    cities = (
        profiles.select("city", "n", "y", F.explode("terms").alias("a"))
        .groupBy("city", "a")
        .agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
        .groupBy("city")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("a", "n"))).alias("times"),
            F.max(F.when(constant, F.col("n"))).alias("size"),
            F.max(F.when(constant, F.col("y"))).alias("y"),
        )
        .withColumn("terms", F.map_keys("times"))
    )
    weight = F.col("times")[F.col("a")] / (F.col("size") + 1)
    taken = _pairs(cities, "terms", "times", "size", "y").groupBy("a", "b").agg(
        F.sum(weight * F.col("times")[F.col("b")]).alias("city_n"), F.sum(weight * F.col("y")).alias("city_y")
    )
    # In the row of (a, constant) y sums over all postings with a.
    equations = taken.join(together, ["a", "b"], "left").na.fill(0.0).collect()

    names = sorted({row.a for row in equations})
    place = {name: i for i, name in enumerate(names)}
    matrix, right = np.diag([float(name != CONSTANT) for name in names]), np.zeros(len(names))
    observations = {}
    for row in equations:
        matrix[place[row.a], place[row.b]] += row.n - row.city_n
        if row.b == CONSTANT:
            right[place[row.a]] = row.y - row.city_y
            observations[row.a] = int(row.n)
    effects = np.linalg.solve(matrix, right) if names else []
    premiums = [
        (name.removeprefix(SKILL), observations[name], float(np.expm1(effect)))
        for name, effect in zip(names, effects)
        if name.startswith(SKILL)
    ]
    return spark.createDataFrame(premiums, "skill_slug string, observations bigint, premium double")
