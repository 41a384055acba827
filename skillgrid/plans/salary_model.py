"""Estimate the monthly RUB salary midpoint of postings that publish none.

Training rows are active postings with comparable salaries (one row per
observation, RUB per month).  A linear regression from Spark ML learns the
logarithm of the midpoint, since roles and levels differ by factors and a few
extreme salaries should not rule the fit.  Role and seniority carry most of it.
What sets one role and level apart beyond that, and even more so skills, city
and work format, must show in many postings before it counts.  Every stage is
distributed, so training and scoring scale with the warehouse.  ``train``
reports the hold-out error next to that of a per-cell mean.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    CountVectorizer, Interaction, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.plans import marts
from skillgrid.session import materialize
from skillgrid.sources.warehouse import Warehouse

CATEGORICAL = ["role_code", "seniority_level", "cell", "city", "work_format"]

# How many postings it takes for half of a deviation to count.
CELL_POSTINGS = 30
DETAIL_POSTINGS = 300


def posting_features(wh: Warehouse) -> DataFrame:
    """Active postings with their categorical fields and skill slugs (empty list when none)."""
    active = marts.active_postings(wh, "city", "work_format")
    skills = (
        marts.posting_skills(wh, active.select("id", "role_code", "role_name", "seniority_level"))
        .groupBy(F.col("vacancy_id").alias("id"))
        .agg(F.collect_set("skill_slug").alias("skills"))
    )
    return active.join(skills, "id", "left").withColumn(
        "cell", F.concat_ws("|", "role_code", "seniority_level")
    ).select(
        "id",
        *[F.coalesce(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("skills"), F.array().cast("array<string>")).alias("skills"),
    )


def training_rows(wh: Warehouse) -> DataFrame:
    # Midpoints of zero or less come from bounds that are no salaries.
    observations = marts.comparable_salaries(wh).withColumnRenamed("vacancy_id", "id").filter("salary_mid > 0")
    return posting_features(wh).join(observations, "id").withColumn("label", F.col("salary_mid").cast("double"))


def fit_salaries(rows: DataFrame) -> PipelineModel:
    """A model that adds the estimated midpoint as ``prediction``."""
    rows = rows.withColumn("log_label", F.log("label"))
    size, spread = rows.agg(F.count("label"), F.stddev("log_label")).first()
    if not size:
        raise ValueError("no posting with a comparable salary to learn from")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL])
    skills = CountVectorizer(inputCol="skills", outputCol="skills_v", binary=True, minDF=1.0)
    details = VectorAssembler(inputCols=["city_oh", "work_format_oh", "skills_v"], outputCol="details")
    # A feature scaled down needs a larger, thus more heavily penalised, coefficient.
    scales = SQLTransformer(
        statement=f"SELECT *, {CELL_POSTINGS ** -0.5}D AS cell_scale, {DETAIL_POSTINGS ** -0.5}D AS detail_scale FROM __THIS__"
    )
    scaled = [
        Interaction(inputCols=["cell_scale", "cell_oh"], outputCol="scaled_cell"),
        Interaction(inputCols=["detail_scale", "details"], outputCol="scaled_details"),
    ]
    features = VectorAssembler(inputCols=["role_code_oh", "seniority_level_oh", "scaled_cell", "scaled_details"], outputCol="features")
    # The regression divides its penalty by the spread of the label and applies it per row.
    regression = LinearRegression(
        labelCol="log_label", predictionCol="log_estimate", regParam=(spread or 1.0) / size, standardization=False
    )
    fitted = Pipeline(stages=[*indexers, encoder, skills, details, scales, *scaled, features, regression]).fit(rows)
    # The mean of salaries lies above the exponential of their mean logarithm.
    level = fitted.transform(rows).agg(F.sum("label") / F.sum(F.exp("log_estimate"))).first()[0]
    estimate = SQLTransformer(statement=f"SELECT *, exp(log_estimate) * {level!r}D AS prediction FROM __THIS__")
    return PipelineModel([*fitted.stages, estimate])


@dataclass(frozen=True)
class SalaryModel:
    model: PipelineModel
    holdout_rmse: float
    baseline_rmse: float


def held_out_estimates(rows: DataFrame, folds: int) -> DataFrame:
    """label, prediction and cell_mean of all rows, each estimated from the other folds only."""
    fold = F.pmod(F.xxhash64("id"), F.lit(folds))
    estimates = []
    for n in range(folds):
        known, unseen = rows.filter(fold != n), rows.filter(fold == n)
        means = known.groupBy("role_code", "seniority_level").agg(F.avg("label").alias("cell_mean"))
        overall = known.agg(F.avg("label")).first()[0]
        estimates.append(
            fit_salaries(known).transform(unseen).join(means, ["role_code", "seniority_level"], "left")
            .select("label", "prediction", F.coalesce("cell_mean", F.lit(overall)).alias("cell_mean"))
        )
    return reduce(DataFrame.unionByName, estimates)


def train(wh: Warehouse, folds: int = 5) -> SalaryModel:
    """Fit on all postings, and report the error on postings left out next to that of a per-cell mean.

    One split would judge by a few extreme salaries, so every posting is left out once.
    """
    rows = materialize(training_rows(wh), "salary-training")
    error = lambda estimate: F.sqrt(F.avg((F.col("label") - F.col(estimate)) ** 2))
    errors = held_out_estimates(rows, folds).agg(error("prediction"), error("cell_mean")).first()
    return SalaryModel(fit_salaries(rows), *errors)


def estimate_missing(wh: Warehouse, model: PipelineModel) -> DataFrame:
    """Estimated midpoint for every active posting that publishes no salary in any currency or period."""
    published = F.col("salary_from").isNotNull() | F.col("salary_to").isNotNull()
    known = wh.salary_info.filter(published).select(F.col("vacancy_id").alias("id"))
    missing = posting_features(wh).join(known, "id", "left_anti")
    return model.transform(missing).select(
        F.col("id").alias("vacancy_id"),
        "role_code",
        "seniority_level",
        F.round("prediction", 2).alias("estimated_salary_mid"),
    )
