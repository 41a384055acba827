"""Apply the current normalisation rules to the payloads already stored.

After a rule has changed, postings can be derived anew from their last raw
payload without crawling again.  Only what the rules derive changes: role,
seniority, employment, work format and skills.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.operators.merge import PARSER_VERSION, upsert_roles, upsert_skills
from skillgrid.operators.normalize import normalize_postings
from skillgrid.session import materialize
from skillgrid.sources.feed import is_json_object
from skillgrid.sources.warehouse import Warehouse

DERIVED = ["role_code", "seniority_level", "employment_type", "work_format", "skills"]


@dataclass(frozen=True)
class Reparsed:
    """The warehouse with newly derived values, and every reparsed posting with what changed."""

    warehouse: Warehouse
    changes: DataFrame


def latest_payloads(wh: Warehouse) -> DataFrame:
    """The newest JSON-object payload of every stored posting, in the shape of a raw feed.

    ``row_no`` is the posting's id; ``payload_id`` the payload's.
    """
    newest = (
        wh.raw_source_metadata.filter(is_json_object(F.col("source_payload")))
        .groupBy("vacancy_id")
        .agg(F.max_by(F.struct("id", "source_payload"), F.struct("collected_at", "id")).alias("last"))
    )
    postings = wh.vacancies.select(F.col("id").alias("vacancy_id"), "source_name", "collected_at", "description_text")
    return newest.join(postings, "vacancy_id").select(
        F.lit("stored").alias("file_name"),
        F.col("vacancy_id").alias("row_no"),
        "source_name",
        "collected_at",
        F.col("last.source_payload").alias("payload"),
        F.col("description_text").alias("stored_description"),
    )


def stored_values(wh: Warehouse) -> DataFrame:
    """vacancy_id and the derived values as the warehouse has them."""
    roles = wh.job_roles.select(F.col("id").alias("role_id"), "role_code")
    slugs = wh.skill_catalog.select(F.col("id").alias("skill_id"), "skill_slug")
    skills = (
        wh.vacancy_skills.select("vacancy_id", "skill_id").join(slugs, "skill_id")
        .groupBy("vacancy_id").agg(F.sort_array(F.collect_set("skill_slug")).alias("skills"))
    )
    postings = wh.vacancies.select(F.col("id").alias("vacancy_id"), "role_id", *DERIVED[1:4])
    none = F.array().cast("array<string>")
    return postings.join(roles, "role_id", "left").join(skills, "vacancy_id", "left").select(
        "vacancy_id", *[F.coalesce(c, none).alias(c) if c == "skills" else c for c in DERIVED]
    )


def reparse_stored_payloads(wh: Warehouse, run_ts: datetime) -> Reparsed:
    """Derive every posting with a usable payload anew; all others stay as they are.

    A payload is usable if it is a JSON object with an id, title and company.
    The stored description serves where the payload holds none.
    """
    parsed = materialize(normalize_postings(latest_payloads(wh), known_description="stored_description"), "reparsed")
    new = parsed.select(
        F.col("row_no").alias("vacancy_id"), F.col("role.code").alias("role_code"), *DERIVED[1:4],
        F.sort_array("skills.slug").alias("skills"),
    )
    stored = stored_values(wh).select("vacancy_id", F.struct(*DERIVED).alias("stored"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in DERIVED]
    changes = materialize(
        new.join(stored, "vacancy_id").select("vacancy_id", *DERIVED, F.array_compact(F.array(*differs)).alias("changed_fields")),
        "reparse-changes",
    )
    return Reparsed(_with_new_values(wh, parsed, changes, run_ts), changes)


def _with_new_values(wh: Warehouse, parsed: DataFrame, changes: DataFrame, run_ts: datetime) -> Warehouse:
    ts = F.lit(run_ts).cast("timestamp")
    roles, skills = upsert_roles(wh.job_roles, parsed, run_ts), upsert_skills(wh.skill_catalog, parsed, run_ts)

    # Postings: only those with a changed field are touched.
    changed = changes.filter(F.size("changed_fields") > 0)
    role_ids = roles.select(F.col("id").alias("new_role_id"), "role_code")
    new = changed.join(role_ids, "role_code", "left").select(
        F.col("vacancy_id").alias("id"), F.struct(F.col("new_role_id").alias("role_id"), *DERIVED[1:4], ts.alias("updated_at")).alias("new")
    )
    replaced = ("role_id", *DERIVED[1:4], "updated_at")
    vacancies = wh.vacancies.join(new, "id", "left").select(
        *[F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in replaced else c for c in wh.vacancies.columns]
    )

    # Links: replaced where the set of skills changed.
    relinked = changed.filter(F.array_contains("changed_fields", "skills")).select("vacancy_id")
    skill_ids = skills.select(F.col("id").alias("skill_id"), F.col("skill_slug").alias("slug"))
    fresh = (
        parsed.select(F.col("row_no").alias("vacancy_id"), F.inline("skills"))
        .join(relinked, "vacancy_id", "left_semi")
        .join(skill_ids, "slug")
        .select("vacancy_id", "skill_id", "is_required", "match_source", ts.alias("created_at"))
    )
    links = wh.vacancy_skills.join(relinked, "vacancy_id", "left_anti").select(fresh.columns).unionByName(fresh)

    # Payloads: the one that was parsed carries the parser's version.
    read = wh.raw_source_metadata.join(changes.select("vacancy_id"), "vacancy_id", "left_semi").filter(
        is_json_object(F.col("source_payload"))
    )
    newest = read.groupBy("vacancy_id").agg(F.max_by("id", F.struct("collected_at", "id")).alias("id"))
    marked = newest.select("id", F.lit(PARSER_VERSION).alias("_version"))
    raw = wh.raw_source_metadata.join(marked, "id", "left").withColumn(
        "parser_version", F.coalesce("_version", "parser_version")
    )
    return wh.with_tables(
        job_roles=roles,
        skill_catalog=skills,
        vacancies=vacancies,
        vacancy_skills=links,
        raw_source_metadata=raw.select(wh.raw_source_metadata.columns),
    )
