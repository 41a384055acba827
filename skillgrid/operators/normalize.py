"""Validation and normalisation of raw posting records.

``normalized_fields`` adds one column per normalised attribute to resolved
records; ``normalize_postings`` packs them into the nested posting shape the
merge consumes.  Everything is a per-row projection: no shuffle, and the only
Python is the batched entity decoder inside field resolution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.functions import rules as R
from skillgrid.functions.parsing import parse_amount, parse_timestamp
from skillgrid.sources.feed import canonical_json, parse_records, resolve_aliases, skill_items

REQUIRED_FIELDS = ("source_vacancy_id", "title", "company_name")


def required_errors(f: Column) -> Column:
    """Messages for missing id, title and company, in that order; empty when none is missing."""
    return F.array_compact(
        F.array(*[F.when(f[name].isNull(), F.lit(f"Missing required field: {name}")) for name in REQUIRED_FIELDS])
    )


def without_errors(resolved: DataFrame) -> DataFrame:
    """The resolved records that miss no required field.

    The optimizer moves conditions on plain columns below the cleaning of
    fields, which would then be repeated for every field they mention.  It
    leaves those on a column with a random part in place.  That part is below
    1 and changes nothing in a comparison of whole numbers.
    """
    return resolved.withColumn("_flaws", F.size("errors") + F.rand(0)).filter(F.col("_flaws") < 1).drop("_flaws")


def salary_record(f: Column) -> Column:
    """struct of the salary when at least one bound parses, else null."""
    lo = parse_amount(f["c_salary_from"])
    hi = parse_amount(f["c_salary_to"])
    record = F.struct(
        lo.alias("salary_from"),
        hi.alias("salary_to"),
        R.map_currency(f["c_currency_code"]).alias("currency_code"),
        R.map_gross_type(f["c_gross_type"]).alias("gross_type"),
        R.map_salary_period(f["c_salary_period"]).alias("salary_period"),
    )
    return F.when(lo.isNotNull() | hi.isNotNull(), record)


def mention_text(f: Column) -> Column:
    """Cleaned title and description joined by a space, lower-cased."""
    return F.lower(F.concat_ws(" ", F.coalesce(f["c_title"], F.lit("")), F.coalesce(f["c_description_text"], F.lit(""))))


def listed_text(items: Column) -> Column:
    """Listed skill items joined by spaces (a phrase may span two items), lower-cased."""
    return F.lower(F.array_join(items, " "))


def with_resolved(feed: DataFrame, only_objects: bool = True) -> DataFrame:
    """Parsed JSON-object records with resolved fields ``f`` and validation ``errors``."""
    records = parse_records(feed)
    if only_objects:
        records = records.filter("is_object")
    resolved = resolve_aliases(records)
    return resolved.withColumn("errors", required_errors(F.col("f")))


def normalized_columns(f: Column, items: Column, mention: Column) -> dict[str, Column]:
    """The normalised attributes of a record, keyed by output name; ``mention`` is its :func:`mention_text`."""
    title = F.coalesce(f["c_title"], F.lit(""))
    city, country = R.split_location(f["c_city"], f["c_country"], f["c_location"])
    return {
        "source_vacancy_id": f["source_vacancy_id"],
        "role": R.classify_role(title, f["c_role_hint"]),
        "title": title,
        "company_name": F.coalesce(f["c_company_name"], F.lit("")),
        "city": city,
        "country": country,
        "seniority_level": R.classify_seniority(title, f["c_seniority_level"]),
        "employment_type": R.map_employment(f["c_employment_type"]),
        "work_format": R.find_work_format(F.concat_ws(" ", F.lower(f["c_work_format"]), mention)),
        "description_text": f["c_description_text"],
        "vacancy_url": f["c_vacancy_url"],
        "published_at": parse_timestamp(f["c_published_at"]),
        "skills": R.skill_entries(listed_text(items), mention),
        "salary": salary_record(f),
    }


POSTING_COLUMNS = [
    "source_name", "source_vacancy_id", "role", "title", "company_name", "city", "country",
    "seniority_level", "employment_type", "work_format", "description_text", "vacancy_url",
    "published_at", "collected_at", "skills", "salary", "raw_payload",
]


def normalize_postings(feed: DataFrame, keep_invalid: bool = False, known_description: str | None = None) -> DataFrame:
    """Nested normalised postings of the valid JSON-object records of a feed.

    Output: file_name, row_no, then the posting columns (source_name and
    collected_at come from the feed row, raw_payload is the payload text).
    With ``keep_invalid`` all records stay, flagged by ``errors`` and
    ``is_object``.  ``known_description`` names a feed column with a cleaned
    description for payloads that hold none.
    """
    resolved = with_resolved(feed, only_objects=not keep_invalid)
    if not keep_invalid:
        resolved = without_errors(resolved)
    if known_description:
        found = F.coalesce(F.col("f.c_description_text"), F.when(F.col("f.description_text").isNull(), F.col(known_description)))
        resolved = resolved.withColumn("f", F.col("f").withField("c_description_text", found))
    # Lower-casing a description takes long, so two rules share the result.
    with_items = resolved.withColumn("_items", skill_items(F.col("f"))).withColumn("_mention", mention_text(F.col("f")))
    cols = normalized_columns(F.col("f"), F.col("_items"), F.col("_mention"))
    extra = ["errors", "is_object"] if keep_invalid else []
    return with_items.select(
        "file_name",
        "row_no",
        "source_name",
        *[cols[name].alias(name) for name in POSTING_COLUMNS[1:13]],
        F.col("collected_at"),
        cols["skills"].alias("skills"),
        cols["salary"].alias("salary"),
        F.col("payload").alias("raw_payload"),
        *extra,
    )


# --- per-attribute views of the feed, one row per JSON-object record ---------

def _view(feed: DataFrame, **columns) -> DataFrame:
    resolved = resolve_aliases(parse_records(feed).filter(F.col("is_object")))
    return resolved.select("file_name", "row_no", *[build(F.col("f")).alias(name) for name, build in columns.items()])


def clean_text_view(feed: DataFrame) -> DataFrame:
    return _view(
        feed,
        title=lambda f: f["c_title"],
        company_name=lambda f: f["c_company_name"],
        description_text=lambda f: f["c_description_text"],
    )


def split_skills_view(feed: DataFrame) -> DataFrame:
    return _view(feed, skills=skill_items)


def classify_role_view(feed: DataFrame) -> DataFrame:
    resolved = resolve_aliases(parse_records(feed).filter(F.col("is_object")))
    role = R.classify_role(F.coalesce(F.col("f.c_title"), F.lit("")), F.col("f.c_role_hint"))
    return resolved.select(
        "file_name", "row_no", role["code"].alias("role_code"), role["name"].alias("role_name"),
        role["group"].alias("role_group"),
    )


def classify_seniority_view(feed: DataFrame) -> DataFrame:
    return _view(
        feed,
        seniority_level=lambda f: R.classify_seniority(F.coalesce(f["c_title"], F.lit("")), f["c_seniority_level"]),
    )


def map_employment_view(feed: DataFrame) -> DataFrame:
    return _view(feed, employment_type=lambda f: R.map_employment(f["c_employment_type"]))


def classify_work_format_view(feed: DataFrame) -> DataFrame:
    return _view(
        feed,
        work_format=lambda f: R.classify_work_format(
            f["c_work_format"], F.coalesce(f["c_title"], F.lit("")), f["c_description_text"]
        ),
    )


def split_location_view(feed: DataFrame) -> DataFrame:
    return _view(
        feed,
        city=lambda f: R.split_location(f["c_city"], f["c_country"], f["c_location"])[0],
        country=lambda f: R.split_location(f["c_city"], f["c_country"], f["c_location"])[1],
    )


def parse_published_at_view(feed: DataFrame) -> DataFrame:
    return _view(feed, published_at=lambda f: parse_timestamp(f["c_published_at"]))


def parse_amounts_view(feed: DataFrame) -> DataFrame:
    return _view(
        feed,
        salary_from=lambda f: parse_amount(f["c_salary_from"]),
        salary_to=lambda f: parse_amount(f["c_salary_to"]),
    )


def map_currency_view(feed: DataFrame) -> DataFrame:
    return _view(feed, currency_code=lambda f: R.map_currency(f["c_currency_code"]))


def map_gross_type_view(feed: DataFrame) -> DataFrame:
    return _view(feed, gross_type=lambda f: R.map_gross_type(f["c_gross_type"]))


def map_salary_period_view(feed: DataFrame) -> DataFrame:
    return _view(feed, salary_period=lambda f: R.map_salary_period(f["c_salary_period"]))


def build_salary_view(feed: DataFrame) -> DataFrame:
    out = _view(feed, salary=salary_record)
    return out.filter(F.col("salary").isNotNull()).select("file_name", "row_no", "salary.*")


def match_skills_view(feed: DataFrame) -> DataFrame:
    return _view(feed, skills=lambda f: R.matched_slugs(mention_text(f)))


def extract_skills_view(feed: DataFrame) -> DataFrame:
    resolved = resolve_aliases(parse_records(feed).filter(F.col("is_object")))
    with_items = resolved.withColumn("_items", skill_items(F.col("f")))
    entries = R.skill_entries(listed_text(F.col("_items")), mention_text(F.col("f")))
    return with_items.select("file_name", "row_no", F.inline(entries)).select(
        "file_name",
        "row_no",
        F.col("slug").alias("skill_slug"),
        F.col("name").alias("skill_name"),
        F.col("category").alias("skill_category"),
        "is_required",
        "match_source",
    )


def validate_required_view(feed: DataFrame) -> DataFrame:
    return _view(feed, errors=required_errors)


def split_rejects_view(feed: DataFrame) -> DataFrame:
    """is_valid and '<id or row_N>: <messages>' for every JSON-object record."""
    resolved = with_resolved(feed)
    label = F.coalesce(F.col("f.source_vacancy_id"), F.concat(F.lit("row_"), F.col("row_no").cast("string")))
    valid = F.size("errors") == 0
    return resolved.select(
        "file_name",
        "row_no",
        valid.alias("is_valid"),
        F.when(~valid, F.concat(label, F.lit(": "), F.array_join("errors", ", "))).alias("message"),
    )


def payload_checksum_view(feed: DataFrame) -> DataFrame:
    """SHA-256 of the payload re-serialised with sorted keys and no white space."""
    records = parse_records(feed).filter(F.col("is_object"))
    return records.select("file_name", "row_no", F.sha2(canonical_json(F.col("payload")), 256).alias("checksum"))


def unmatched_skill_terms(feed: DataFrame) -> DataFrame:
    """Listed skill terms (lower-cased) that match no dictionary skill, with the rows listing them.

    Terms are de-duplicated within a row before the shuffle, and the count is
    a partial aggregate, so a very common term does not overload one task.
    """
    resolved = resolve_aliases(parse_records(feed).filter(F.col("is_object")))
    items = F.transform(skill_items(F.col("f")), lambda x: F.lower(x))
    unmatched = F.filter(
        items, lambda x: ~F.exists(F.array(*[hit for _, hit in R.skill_hits(x)]), lambda h: h)
    )
    return (
        resolved.select(F.explode(F.array_distinct(unmatched)).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    )


def unclassified_titles(feed: DataFrame) -> DataFrame:
    """Lower-cased titles of valid records that fall through to other_data_role, with hint counts."""
    resolved = without_errors(with_resolved(feed))
    role = R.classify_role(F.coalesce(F.col("f.c_title"), F.lit("")), F.col("f.c_role_hint"))
    fallthrough = resolved.filter(role["code"] == R.FALLBACK_ROLE[0])
    return fallthrough.groupBy(F.lower(F.col("f.c_title")).alias("title")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count(F.col("f.c_role_hint")).cast("bigint").alias("role_hints"),
    )
