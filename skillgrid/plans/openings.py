"""Postings that advertise one opening again, on another job board or under a new id."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.functions.text import WHITESPACE_RUN
from skillgrid.session import materialize
from skillgrid.sources.warehouse import Warehouse

OPENING_COLUMNS = ["id", "postings", "sources", "first_seen", "last_seen"]


def _folded(text: str) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), WHITESPACE_RUN, " "))


def openings_by_posting(vacancies: DataFrame, max_gap: timedelta = timedelta(days=30)) -> tuple[DataFrame, DataFrame]:
    """The openings behind all active postings, and posting_id with opening_id.

    Postings are alike if company, title and city agree but for case and white
    space (missing ones only with missing ones).  In order of time, alike
    postings belong to one opening as long as none follows the one before by
    more than ``max_gap``.

    Time is cut into slots as long as the gap.  Alike postings in one slot
    always belong together, so they shrink to one row before the slots of an
    employer are put in order, however often it posts.
    """
    longest = max_gap // timedelta(microseconds=1)
    active = vacancies.filter("is_active").select(
        "id",
        "source_name",
        F.struct(*[_folded(c).alias(c) for c in ("company_name", "title", "city")]).alias("advert"),
        F.coalesce("published_at", "collected_at").alias("seen"),
    )
    micros = F.unix_micros("seen")
    active = active.withColumn("slot", micros - F.pmod(micros, F.lit(max(longest, 1))))
    slots = active.groupBy("advert", "slot").agg(
        F.max(F.struct("seen", "id")).alias("latest"),
        F.count(F.lit(1)).alias("postings"),
        F.collect_set("source_name").alias("sources"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )
    in_time = Window.partitionBy("advert").orderBy("slot")
    gap = F.unix_micros("first_seen") - F.unix_micros(F.lag("last_seen").over(in_time))
    runs = slots.withColumn("starts", F.coalesce((gap > longest).cast("int"), F.lit(1)))
    runs = runs.withColumn("run", F.sum("starts").over(in_time))
    whole = Window.partitionBy("advert", "run")
    runs = materialize(runs.withColumn("opening_id", F.max("latest").over(whole)["id"]), "opening-slots")

    openings = runs.groupBy("advert", "run").agg(
        F.max("opening_id").alias("id"),
        F.sum("postings").alias("postings"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("sources"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    found = runs.select(F.col("advert").alias("a"), F.col("slot").alias("s"), "opening_id")
    same = F.col("advert").eqNullSafe(F.col("a")) & F.col("slot").eqNullSafe(F.col("s"))
    members = active.join(found, same).select(F.col("id").alias("posting_id"), "opening_id")
    return openings.select(*OPENING_COLUMNS), members


def count_openings_once(wh: Warehouse, openings: DataFrame) -> Warehouse:
    """The warehouse with only the latest posting of every opening, for marts that count openings."""
    return wh.with_tables(vacancies=wh.vacancies.join(openings.select("id"), "id", "left_semi"))
