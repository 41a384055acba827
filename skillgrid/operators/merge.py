"""Incremental merge of normalised postings into the six-table warehouse.

A *batch* is a DataFrame of normalised postings (see
``operators.normalize.normalize_postings``) with ``file_name`` and
``row_no``.  Arrival order is (collected_at, file_name, row_no); the last
record of each natural key (source_name, source_vacancy_id) wins.

Each step maps (current table, batch) to the next table with joins:

* last-record-wins is a ``max_by`` aggregate, combined map-side, so a key
  repeated millions of times never gathers its rows in one task;
* each table is merged with one outer join on its key, so an update
  overwrites every business column (nulls included) and keeps identity
  columns, while untouched rows pass through unchanged;
* new posting ids follow the largest id in use; every partition numbers its
  own rows from where the one before it ends, so ids never collide and no
  single task numbers all rows.

A batch may hold several files.  The result is that of merging them one after
another: roles and skills come from the last record per key of *each* file, and
a salary that any file removed is new when a later file brings it back.

One ``run_ts`` stamps every row the run writes.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.session import materialize
from skillgrid.sources.feed import canonical_json
from skillgrid.sources.warehouse import Warehouse

NATURAL_KEY = ["source_name", "source_vacancy_id"]
ARRIVAL = ["collected_at", "file_name", "row_no"]
PARSER_VERSION = "rule_based_v1"
LOADED_STATUS = 200
BUSINESS_COLUMNS = [
    "title", "company_name", "city", "country", "seniority_level", "employment_type", "work_format",
    "description_text", "vacancy_url", "published_at", "collected_at",
]


def dedupe_last_wins(batch: DataFrame) -> DataFrame:
    """One row per natural key: the full record that arrived last."""
    record = F.struct(*[F.col(c) for c in batch.columns])
    order = F.struct(*[F.col(c) for c in ARRIVAL])
    last = batch.groupBy(*NATURAL_KEY).agg(F.max_by(record, order).alias("_last"))
    return last.select("_last.*")


def last_of_each_file(batch: DataFrame) -> DataFrame:
    """Natural key, role, skills and salary of the last record per key in every file."""
    order = F.struct(*[F.col(c) for c in ARRIVAL])
    last = batch.groupBy("file_name", *NATURAL_KEY).agg(
        F.max_by(F.struct("role", "skills", "salary"), order).alias("_last")
    )
    return last.select(*NATURAL_KEY, "_last.*")


def _payload_checksum(payload: Column) -> Column:
    return F.sha2(canonical_json(payload), 256)


@dataclass(frozen=True)
class MergeResult:
    """The warehouse after a merge, plus the tables keyed by posting natural key."""

    warehouse: Warehouse
    salaries: DataFrame
    links: DataFrame
    raw: DataFrame


@dataclass(frozen=True)
class LargestIds:
    """The largest ids in use, for merges into a part of a warehouse."""

    posting: int
    payload: int


def _numbered_after_max(merged: DataFrame, order: str) -> Column:
    """Ids for rows without one: the largest existing id plus their rank by ``order``.

    Used for the dimensions only, whose size stays fixed, so the global
    window runs over a handful of rows.
    """
    everything = Window.partitionBy()
    fresh_rank = F.sum(F.when(F.col("id").isNull(), 1).otherwise(0)).over(
        Window.orderBy(F.col("id").isNotNull(), order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (F.coalesce(F.max("id").over(everything), F.lit(0)) + fresh_rank).cast("bigint")


def upsert_roles(roles: DataFrame, batch: DataFrame, run_ts: datetime) -> DataFrame:
    """Roles of the batch merged by code: matches keep id and created_at, new codes get new ids."""
    seen = batch.select(
        F.col("role.code").alias("role_code"),
        F.col("role.name").alias("b_name"),
        F.col("role.group").alias("b_group"),
    ).groupBy("role_code").agg(F.max("b_name").alias("b_name"), F.max("b_group").alias("b_group"))
    merged = roles.join(seen, "role_code", "full_outer")
    matched = F.col("b_name").isNotNull()
    return merged.select(
        F.coalesce(F.col("id"), _numbered_after_max(merged, "role_code")).alias("id"),
        "role_code",
        F.when(matched, F.col("b_name")).otherwise(F.col("role_name")).alias("role_name"),
        F.when(matched, F.col("b_group")).otherwise(F.col("role_group")).alias("role_group"),
        F.coalesce(F.col("created_at"), F.lit(run_ts).cast("timestamp")).alias("created_at"),
    )


def batch_skills(batch: DataFrame) -> DataFrame:
    """Distinct skills (slug, name, category) carried by the batch's postings."""
    return (
        batch.select(F.explode("skills").alias("s"))
        .select(F.col("s.slug").alias("skill_slug"), F.col("s.name").alias("b_name"), F.col("s.category").alias("b_category"))
        .groupBy("skill_slug")
        .agg(F.max("b_name").alias("b_name"), F.max("b_category").alias("b_category"))
    )


def upsert_skills(skills: DataFrame, batch: DataFrame, run_ts: datetime) -> DataFrame:
    """Skills of the batch merged by slug: matches keep id, created_at and is_active."""
    merged = skills.join(batch_skills(batch), "skill_slug", "full_outer")
    matched = F.col("b_name").isNotNull()
    return merged.select(
        F.coalesce(F.col("id"), _numbered_after_max(merged, "skill_slug")).alias("id"),
        F.when(matched, F.col("b_name")).otherwise(F.col("skill_name")).alias("skill_name"),
        "skill_slug",
        F.when(matched, F.col("b_category")).otherwise(F.col("skill_category")).alias("skill_category"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        F.coalesce(F.col("created_at"), F.lit(run_ts).cast("timestamp")).alias("created_at"),
    )


def upsert_vacancies(vacancies: DataFrame, batch: DataFrame, roles: DataFrame, run_ts: datetime) -> DataFrame:
    """Overwrite batch postings by natural key (nulls included), insert new ones, keep the rest.

    Inserted postings have a null id until :func:`number_new_postings`.
    """
    ts = F.lit(run_ts).cast("timestamp")
    role_ids = roles.select(F.col("id").alias("b_role_id"), F.col("role_code").alias("b_role_code"))
    incoming = batch.select(
        *NATURAL_KEY,
        F.col("role.code").alias("b_role_code"),
        *[F.col(c).alias(f"b_{c}") for c in BUSINESS_COLUMNS],
        F.lit(True).alias("_in_batch"),
    ).join(role_ids, "b_role_code", "left")
    merged = vacancies.join(incoming, NATURAL_KEY, "full_outer")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    is_new = F.col("id").isNull()

    def pick(column: str) -> Column:
        return F.when(in_batch, F.col(f"b_{column}")).otherwise(F.col(column)).alias(column)

    return merged.select(
        "id",
        "source_name",
        "source_vacancy_id",
        F.when(in_batch, F.col("b_role_id")).otherwise(F.col("role_id")).alias("role_id"),
        *[pick(c) for c in BUSINESS_COLUMNS[:10]],
        pick("collected_at"),
        F.when(in_batch, F.lit(True)).otherwise(F.col("is_active")).alias("is_active"),
        F.when(is_new, ts).otherwise(F.col("created_at")).alias("created_at"),
        F.when(in_batch, ts).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def largest_posting_id(wh: Warehouse) -> int:
    """The largest id that a posting has or that a salary, link or payload refers to (0 if none)."""
    ids = wh.vacancies.select("id")
    for child in (wh.salary_info, wh.vacancy_skills, wh.raw_source_metadata):
        ids = ids.union(child.select("vacancy_id"))
    return max(ids.agg(F.max("id")).first()[0] or 0, 0)


def number_new_postings(vacancies: DataFrame, largest_used: int) -> DataFrame:
    """Write the postings, and give each one without an id its own above ``largest_used``."""
    # monotonically_increasing_id: the partition above bit 33, the row within it below.
    rows = materialize(vacancies.withColumn("_row", F.monotonically_increasing_id()), "postings")
    place = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    sizes = rows.filter(F.col("id").isNull()).groupBy("_part").agg((F.max(place) + 1).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    starts = sizes.select("_part", (before + F.lit(largest_used + 1)).alias("_start"))
    # One row per partition of the written table, so it is always small enough to broadcast.
    return rows.join(F.broadcast(starts), "_part", "left").select(
        F.coalesce(F.col("id"), F.col("_start") + place).alias("id"), *[c for c in vacancies.columns if c != "id"]
    )


def _posting_ids(vacancies: DataFrame) -> DataFrame:
    return vacancies.select(F.col("id").alias("vacancy_id"), *NATURAL_KEY)


def batch_posting_ids(vacancies_after: DataFrame, batch: DataFrame) -> DataFrame:
    """(vacancy_id, natural key) of every stored posting whose key is in the batch."""
    return _posting_ids(vacancies_after).join(batch.select(*NATURAL_KEY), NATURAL_KEY, "left_semi")


def _with_natural_key(table: DataFrame, vacancies_after: DataFrame) -> DataFrame:
    """Attach the natural key of each row's posting (columns the table already has are kept)."""
    missing = [c for c in NATURAL_KEY if c not in table.columns]
    keys = vacancies_after.select(F.col("id").alias("vacancy_id"), *missing)
    return table.join(keys, "vacancy_id", "left")


def sync_salaries(
    salaries: DataFrame, vacancies_after: DataFrame, batch: DataFrame, removed: DataFrame, run_ts: datetime
) -> DataFrame:
    """Upsert each batch posting's salary, or delete its rows when the new record has none.

    ``removed`` holds the natural keys whose salary some file of the batch
    removed: their stored rows are gone, whatever a later file brings.
    Returns the whole table with each row's posting natural key (null for orphans).
    """
    ts = F.lit(run_ts).cast("timestamp")
    targets = _posting_ids(vacancies_after).join(
        batch.select(*NATURAL_KEY, F.col("salary").alias("b_salary")), NATURAL_KEY
    ).select("vacancy_id", "b_salary", F.lit(True).alias("_target"))
    kept = salaries.join(batch_posting_ids(vacancies_after, removed), "vacancy_id", "left_anti")
    merged = kept.withColumn("_stored", F.lit(True)).join(targets, "vacancy_id", "full_outer")
    targeted = F.coalesce(F.col("_target"), F.lit(False))
    has_new = F.col("b_salary").isNotNull()
    out = merged.filter(~targeted | has_new).select(
        "vacancy_id",
        *[
            F.when(targeted, F.col(f"b_salary.{c}")).otherwise(F.col(c)).alias(c)
            for c in ("salary_from", "salary_to", "currency_code", "gross_type", "salary_period")
        ],
        "salary_comment",
        F.when(F.col("_stored").isNull(), ts).otherwise(F.col("created_at")).alias("created_at"),
    )
    return _with_natural_key(out, vacancies_after)


def replace_skill_links(
    links: DataFrame, vacancies_after: DataFrame, skills_after: DataFrame, batch: DataFrame, run_ts: datetime
) -> DataFrame:
    """Replace all links of each batch posting with the skills of its new record."""
    ts = F.lit(run_ts).cast("timestamp")
    kept = links.join(batch_posting_ids(vacancies_after, batch).select("vacancy_id"), "vacancy_id", "left_anti")
    skill_ids = skills_after.select(F.col("id").alias("skill_id"), F.col("skill_slug").alias("slug"))
    fresh = (
        _posting_ids(vacancies_after).join(batch.select(*NATURAL_KEY, "skills"), NATURAL_KEY)
        .select("vacancy_id", F.inline("skills"))
        .join(skill_ids, "slug")
        .select("vacancy_id", "skill_id", "is_required", "match_source", ts.alias("created_at"))
    )
    return _with_natural_key(kept.unionByName(fresh), vacancies_after)


def upsert_raw_payloads(
    raw: DataFrame, vacancies_after: DataFrame, batch: DataFrame, run_ts: datetime, largest_used: int | None = None
) -> DataFrame:
    """Keep the latest raw payload and its provenance for each batch posting.

    A posting gets at most one new row, so its id above the largest one in use
    (by default, that of ``raw``) is free.
    """
    if largest_used is None:
        largest_used = raw.agg(F.max("id")).first()[0] or 0
    ts = F.lit(run_ts).cast("timestamp")
    new_id = F.col("vacancy_id") + F.lit(largest_used)
    targets = _posting_ids(vacancies_after).join(
        batch.select(
            *NATURAL_KEY,
            F.col("vacancy_url").alias("b_url"),
            F.col("raw_payload").alias("b_payload"),
            F.col("collected_at").alias("b_collected_at"),
        ),
        NATURAL_KEY,
    ).select("vacancy_id", F.col("source_name").alias("b_source"), "b_url", "b_payload", "b_collected_at")
    merged = raw.join(targets, "vacancy_id", "full_outer")
    in_batch = F.col("b_payload").isNotNull()
    out = merged.select(
        F.coalesce(F.col("id"), new_id).alias("id"),
        "vacancy_id",
        F.when(in_batch, F.col("b_source")).otherwise(F.col("source_name")).alias("source_name"),
        F.when(in_batch, F.col("b_url")).otherwise(F.col("source_url")).alias("source_url"),
        F.when(in_batch, F.col("b_payload")).otherwise(F.col("source_payload")).alias("source_payload"),
        F.when(in_batch, F.lit(PARSER_VERSION)).otherwise(F.col("parser_version")).alias("parser_version"),
        F.when(in_batch, F.lit(LOADED_STATUS)).otherwise(F.col("http_status")).cast("int").alias("http_status"),
        F.when(in_batch, _payload_checksum(F.col("b_payload"))).otherwise(F.col("checksum")).alias("checksum"),
        F.when(in_batch, F.col("b_collected_at")).otherwise(F.col("collected_at")).alias("collected_at"),
        F.coalesce(F.col("created_at"), ts).alias("created_at"),
    )
    return _with_natural_key(out, vacancies_after)


def merge_batch(
    wh: Warehouse, batch: DataFrame, run_ts: datetime, deduped: bool = False, largest: LargestIds | None = None
) -> MergeResult:
    """Merge a batch of normalised postings into the warehouse (all six tables).

    A ``deduped`` batch holds one record per posting and counts as one file.
    If ``wh`` is a part of a warehouse, ``largest`` gives the ids in use in all of it.
    """
    # The batch feeds six merges, so what they need of it is written first.
    last = materialize(batch if deduped else dedupe_last_wins(batch), "batch")
    per_file = last if deduped else materialize(last_of_each_file(batch), "batch-by-file")
    roles = upsert_roles(wh.job_roles, per_file, run_ts)
    skills = upsert_skills(wh.skill_catalog, per_file, run_ts)
    largest_posting = largest_posting_id(wh) if largest is None else largest.posting
    vacancies = number_new_postings(upsert_vacancies(wh.vacancies, last, roles, run_ts), largest_posting)
    removed = per_file.filter(F.col("salary").isNull()).select(*NATURAL_KEY)
    salaries = sync_salaries(wh.salary_info, vacancies, last, removed, run_ts)
    links = replace_skill_links(wh.vacancy_skills, vacancies, skills, last, run_ts)
    raw = upsert_raw_payloads(wh.raw_source_metadata, vacancies, last, run_ts, largest and largest.payload)
    new_wh = Warehouse(
        vacancies=vacancies,
        salary_info=salaries.select(wh.salary_info.columns),
        vacancy_skills=links.select(wh.vacancy_skills.columns),
        raw_source_metadata=raw.select(wh.raw_source_metadata.columns),
        job_roles=roles,
        skill_catalog=skills,
    )
    return MergeResult(new_wh, salaries, links, raw)


def insert_if_absent(vacancies: DataFrame, roles: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch postings whose natural key is not stored yet and whose role code exists."""
    last = dedupe_last_wins(batch)
    fresh = last.join(vacancies.select(*NATURAL_KEY), NATURAL_KEY, "left_anti")
    role_ids = roles.select(F.col("id").alias("role_id"), F.col("role_code"))
    return fresh.join(role_ids, F.col("role.code") == F.col("role_code")).select(
        *NATURAL_KEY, F.col("role_id").cast("bigint").alias("role_id"), "title", "company_name", "published_at"
    )


def detect_changed_payloads(vacancies: DataFrame, raw: DataFrame, batch: DataFrame) -> DataFrame:
    """'new', 'changed' or 'unchanged' per batch key, comparing parsed payloads (not stored checksums).

    The batch is read for two joins, so what they need of it is written first.
    """
    last = dedupe_last_wins(batch.select(*NATURAL_KEY, *ARRIVAL, "raw_payload"))
    last = materialize(last.select(*NATURAL_KEY, _payload_checksum(F.col("raw_payload")).alias("incoming")), "batch")
    stored = (
        vacancies.select(F.col("id").alias("vacancy_id"), *NATURAL_KEY)
        .join(raw.select("vacancy_id", "source_payload"), "vacancy_id")
        .join(last.select(*NATURAL_KEY), NATURAL_KEY, "left_semi")
        .select(*NATURAL_KEY, _payload_checksum(F.col("source_payload")).alias("stored"), F.lit(True).alias("has_row"))
    )
    compared = last.join(stored, NATURAL_KEY, "left").groupBy(*NATURAL_KEY).agg(
        F.count("has_row").alias("n_stored"),
        F.max(F.coalesce(F.col("stored") == F.col("incoming"), F.lit(False))).alias("same"),
    )
    change = F.when(F.col("n_stored") == 0, "new").when(F.col("same"), "unchanged").otherwise("changed")
    return compared.select(*NATURAL_KEY, change.alias("change"))


def delete_postings(wh: Warehouse, doomed: DataFrame) -> Warehouse:
    """Remove the given posting ids (column ``id``) and every salary, link and raw row with them."""
    ids = doomed.select(F.col("id").alias("vacancy_id")).distinct()
    return wh.with_tables(
        vacancies=wh.vacancies.join(ids.withColumnRenamed("vacancy_id", "id"), "id", "left_anti"),
        salary_info=wh.salary_info.join(ids, "vacancy_id", "left_anti"),
        vacancy_skills=wh.vacancy_skills.join(ids, "vacancy_id", "left_anti"),
        raw_source_metadata=wh.raw_source_metadata.join(ids, "vacancy_id", "left_anti"),
    )


def delete_dimensions(wh: Warehouse, role_ids: DataFrame, skill_ids: DataFrame) -> tuple[Warehouse, DataFrame]:
    """Delete roles and skills nobody references; return the new warehouse and the refused ids."""
    used_roles = wh.vacancies.select(F.col("role_id").alias("id")).distinct()
    used_skills = wh.vacancy_skills.select(F.col("skill_id").alias("id")).distinct()
    role_ids = role_ids.select("id").distinct()
    skill_ids = skill_ids.select("id").distinct()
    refused = (
        role_ids.join(used_roles, "id", "left_semi").select(F.lit("job_roles").alias("table_name"), "id")
        .unionByName(skill_ids.join(used_skills, "id", "left_semi").select(F.lit("skill_catalog").alias("table_name"), "id"))
    )
    drop_roles = role_ids.join(used_roles, "id", "left_anti")
    drop_skills = skill_ids.join(used_skills, "id", "left_anti")
    new_wh = wh.with_tables(
        job_roles=wh.job_roles.join(drop_roles, "id", "left_anti"),
        skill_catalog=wh.skill_catalog.join(drop_skills, "id", "left_anti"),
    )
    return new_wh, refused
