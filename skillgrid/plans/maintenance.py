"""Upkeep of a posting warehouse: finding stored payloads by a field, and retiring stale postings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.operators.merge import NATURAL_KEY
from skillgrid.sources.feed import objects, resolve_aliases


def payload_field_search(raw: DataFrame, field: str, value: str) -> DataFrame:
    """Rows of the raw payload table whose top-level ``field`` is ``value``: id, vacancy_id.

    Strings must be equal exactly; numbers and booleans by their JSON text.
    """
    quoted = field.replace("\\", "\\\\").replace("'", "\\'")
    path = f"$['{quoted}']"
    found = F.try_variant_get("record", path, "variant")
    kind = F.schema_of_variant(found)
    text = F.when(kind == "STRING", F.try_variant_get("record", path, "string")).when(
        ~kind.rlike("^(ARRAY|OBJECT|VOID)"), F.get_json_object("source_payload", path)
    )
    return objects(raw, "source_payload").filter(text == value).select("id", "vacancy_id")


def stale_postings(vacancies: DataFrame, feed: DataFrame, cut_off: datetime) -> DataFrame:
    """Active postings last crawled before ``cut_off``: id, natural key and last_crawl.

    A crawl counts if the posting appears in it at all, also with a record
    that could not be loaded.  Crawls are reduced to one row per key before
    they meet the postings; records without an id have no posting to meet.
    """
    seen = resolve_aliases(objects(feed)).select(
        "source_name", F.col("f.source_vacancy_id").alias("source_vacancy_id"), "collected_at"
    )
    stored = vacancies.select(*NATURAL_KEY, "collected_at")
    last = stored.unionByName(seen).groupBy(*NATURAL_KEY)
    last = last.agg(F.max("collected_at").alias("last_crawl")).filter(F.col("last_crawl") < F.lit(cut_off))
    return vacancies.filter("is_active").join(last, NATURAL_KEY).select("id", *NATURAL_KEY, "last_crawl")


def deactivate(vacancies: DataFrame, postings: DataFrame) -> DataFrame:
    """``vacancies`` with the given ids inactive and all other rows unchanged."""
    stale = postings.select("id").distinct().withColumn("is_stale", F.lit(True))
    active = F.col("is_active") & F.col("is_stale").isNull()
    return vacancies.join(stale, "id", "left").withColumn("is_active", active).select(*vacancies.columns)
