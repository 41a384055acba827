"""Job entry points: each takes a SparkSession and the folder holding the tables.

The folder holds one Parquet dataset per table, named ``<table>.parquet``:
the six warehouse tables (vacancies, salary_info, vacancy_skills,
raw_source_metadata, job_roles, skill_catalog) and the raw feeds
(posting_feed, csv_feed_lines).  Each job returns a lazy DataFrame; jobs that
write tables do so under the session's checkpoint folder and return a report.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from skillgrid.operators import audits as AU
from skillgrid.operators import enforce
from skillgrid.operators import merge as M
from skillgrid.operators import normalize as NZ
from skillgrid.plans import ingest as IN
from skillgrid.plans import lifecycle as LC
from skillgrid.plans import maintenance as MT
from skillgrid.session import fresh_dir, materialize
from skillgrid.plans import (
    aliases, bundles, crawls, history, learning_path, marts, openings, refresh, reparse, reports, salary_effects, serving,
)
from skillgrid.sources import feed as FD
from skillgrid.sources import files as FS
from skillgrid.sources.warehouse import Warehouse, read_table, write_snapshot


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.read(spark, folder)


# --- marts -------------------------------------------------------------------

def top_skills_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_skills_by_role(_wh(spark, folder))


def skills_trend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return marts.skills_trend_monthly(_wh(spark, folder))


def role_skill_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return marts.role_skill_distribution(_wh(spark, folder))


def junior_roles_overview(spark: SparkSession, folder: str) -> DataFrame:
    return marts.junior_roles_overview(_wh(spark, folder))


def skill_premium_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return marts.skill_premium_by_city(_wh(spark, folder))


def skill_learning_path(spark: SparkSession, folder: str) -> DataFrame:
    return learning_path.skill_learning_path(_wh(spark, folder))


def skill_salary_premium(spark: SparkSession, folder: str) -> DataFrame:
    return marts.skill_salary_premium(_wh(spark, folder))


def approx_junior_salary_median(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_junior_salary_median(_wh(spark, folder))


def approx_skill_salary_premium(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_skill_salary_premium(_wh(spark, folder))


def share_metric(spark: SparkSession, folder: str) -> DataFrame:
    return marts.share_metric(_wh(spark, folder))


def premium_metric(spark: SparkSession, folder: str) -> DataFrame:
    return marts.premium_metric(_wh(spark, folder))


def location_format_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return marts.location_format_breakdown(_wh(spark, folder))


# --- serving queries ---------------------------------------------------------

def list_roles(spark: SparkSession, folder: str) -> DataFrame:
    return serving.list_roles(_wh(spark, folder))


def query_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    return serving.query_top_skills(_wh(spark, folder))


def query_skill_trends(spark: SparkSession, folder: str) -> DataFrame:
    return serving.query_skill_trends(_wh(spark, folder))


def query_salary_premium(spark: SparkSession, folder: str) -> DataFrame:
    return serving.query_salary_premium(_wh(spark, folder))


def query_skill_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return serving.query_skill_distribution(_wh(spark, folder))


def query_junior_overview(spark: SparkSession, folder: str) -> DataFrame:
    return serving.query_junior_overview(_wh(spark, folder))


def junior_data_scientist_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The top ten skills of junior data scientists."""
    return serving.query_top_skills(_wh(spark, folder), "data_scientist", ["junior"], 10)


# --- reports -----------------------------------------------------------------

def trends_for_skills(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trends_for_skills(_wh(spark, folder))


def skill_options(spark: SparkSession, folder: str) -> DataFrame:
    return reports.skill_options(_wh(spark, folder))


def available_periods(spark: SparkSession, folder: str) -> DataFrame:
    return reports.available_periods(_wh(spark, folder))


def filter_period(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_period(_wh(spark, folder))


def market_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.market_summary(_wh(spark, folder))


def leading_skills(spark: SparkSession, folder: str) -> DataFrame:
    return reports.leading_skills(_wh(spark, folder))


def role_skill_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.role_skill_matrix(_wh(spark, folder))


def top_premiums(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_premiums(_wh(spark, folder))


def top_entry_role(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_entry_role(_wh(spark, folder))


def report_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_tables_long(_wh(spark, folder))


def readiness_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.readiness_report(_wh(spark, folder))


# --- raw feed: field resolution and normalisation ------------------------------

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posting_feed")


def resolve_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return FD.resolved_fields(FD.objects(_feed(spark, folder)))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.clean_text_view(_feed(spark, folder))


def split_skills(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.split_skills_view(_feed(spark, folder))


def classify_role(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.classify_role_view(_feed(spark, folder))


def classify_seniority(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.classify_seniority_view(_feed(spark, folder))


def map_employment(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.map_employment_view(_feed(spark, folder))


def classify_work_format(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.classify_work_format_view(_feed(spark, folder))


def split_location(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.split_location_view(_feed(spark, folder))


def parse_published_at(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.parse_published_at_view(_feed(spark, folder))


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.parse_amounts_view(_feed(spark, folder))


def map_currency(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.map_currency_view(_feed(spark, folder))


def map_gross_type(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.map_gross_type_view(_feed(spark, folder))


def map_salary_period(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.map_salary_period_view(_feed(spark, folder))


def build_salary(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.build_salary_view(_feed(spark, folder))


def match_skills(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.match_skills_view(_feed(spark, folder))


def extract_skills(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.extract_skills_view(_feed(spark, folder))


def normalize_postings(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.normalize_postings(_feed(spark, folder))


def payload_checksum(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.payload_checksum_view(_feed(spark, folder))


def validate_required(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.validate_required_view(_feed(spark, folder))


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.split_rejects_view(_feed(spark, folder))


def unmatched_skill_terms(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.unmatched_skill_terms(_feed(spark, folder))


def unclassified_titles(spark: SparkSession, folder: str) -> DataFrame:
    return NZ.unclassified_titles(_feed(spark, folder))


def suggest_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """For titles and skill terms that the rules miss, the closest known wording with its role or skill."""
    return aliases.suggest_aliases(_feed(spark, folder))


def salary_midpoint(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).salaries_with_mid().select("vacancy_id", "salary_from", "salary_to", "salary_mid")


# --- audits ------------------------------------------------------------------

def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return AU.audit_constraints(_wh(spark, folder))


def audit_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return AU.audit_unique_keys(_wh(spark, folder))


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return AU.audit_foreign_keys(_wh(spark, folder))


# --- incremental merge of the feed ---------------------------------------------

def _last_records(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's valid normalised records, last record per natural key, written once."""
    return M.dedupe_last_wins(NZ.normalize_postings(_feed(spark, folder)))


def dedupe_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    last = M.dedupe_last_wins(NZ.normalize_postings(_feed(spark, folder)))
    return last.select("source_name", "source_vacancy_id", "file_name", "row_no")


def upsert_roles(spark: SparkSession, folder: str) -> DataFrame:
    return M.upsert_roles(_wh(spark, folder).job_roles, _last_records(spark, folder), IN.run_timestamp())


def upsert_skills(spark: SparkSession, folder: str) -> DataFrame:
    return M.upsert_skills(_wh(spark, folder).skill_catalog, _last_records(spark, folder), IN.run_timestamp())


def _merged(spark: SparkSession, folder: str) -> M.MergeResult:
    return M.merge_batch(_wh(spark, folder), _last_records(spark, folder), IN.run_timestamp(), deduped=True)


def upsert_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder).warehouse.vacancies


def sync_salaries(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder).salaries.select(
        "source_name", "source_vacancy_id", "vacancy_id", "salary_from", "salary_to", "currency_code",
        "gross_type", "salary_period", "salary_comment", "created_at",
    )


def replace_skill_links(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder).links.select(
        "source_name", "source_vacancy_id", "vacancy_id", "skill_id", "is_required", "match_source", "created_at"
    )


def upsert_raw_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder).raw.select(
        "id", "source_name", "source_vacancy_id", "vacancy_id", "source_url", "source_payload",
        "parser_version", "http_status", "checksum", "collected_at", "created_at",
    )


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return M.insert_if_absent(wh.vacancies, wh.job_roles, NZ.normalize_postings(_feed(spark, folder)))


def detect_changed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return M.detect_changed_payloads(wh.vacancies, wh.raw_source_metadata, NZ.normalize_postings(_feed(spark, folder)))


def delete_cascade(spark: SparkSession, folder: str, role_ids: tuple = (), skill_ids: tuple = ()) -> DataFrame:
    """Delete inactive postings with their child rows, then the given roles and skills that nothing uses.

    The six tables go to a new snapshot.  Roles and skills still in use are
    kept and written to a table of refusals beside it.
    """
    wh = _wh(spark, folder)
    after = M.delete_postings(wh, wh.vacancies.filter(~F.col("is_active")))
    asked = [spark.createDataFrame([(i,) for i in ids], "id bigint") for ids in (role_ids, skill_ids)]
    after, refused = M.delete_dimensions(after, *asked)
    materialize(refused, "refused-deletions")
    snapshot = write_snapshot(after, fresh_dir(spark, "warehouse"))
    written = Warehouse.read(spark, snapshot)
    rows = [
        (name, wh.tables()[name].count(), written.tables()[name].count()) for name in wh.tables()
    ]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


# --- loading raw files -----------------------------------------------------------

def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the JSON load: parse, validate and count every file; nothing is written."""
    return IN.file_report(IN.checked_records(_feed(spark, folder)), dry_run=True).select(IN.REPORT_COLUMNS)


def ingest_json_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load every crawl file of posting_feed into a new warehouse snapshot; report per file."""
    result = IN.ingest_feed(_wh(spark, folder), _feed(spark, folder), IN.run_timestamp())
    materialize(result.rejects, "reject-messages")
    write_snapshot(result.warehouse, fresh_dir(spark, "warehouse"))
    return result.report


def quarantine_ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load record by record; bad records go to a quarantine table, the rest are merged."""
    result = IN.quarantine_ingest(_wh(spark, folder), _feed(spark, folder), IN.run_timestamp())
    bad = materialize(result.rejects, "quarantine")
    materialize(result.report, "quarantine-report")
    write_snapshot(result.warehouse, fresh_dir(spark, "warehouse"))
    return bad


def payload_field_search(spark: SparkSession, folder: str, field: str = "currency", value: str = "GBP") -> DataFrame:
    """Stored raw payloads whose top-level ``field`` has the given value."""
    return MT.payload_field_search(read_table(spark, folder, "raw_source_metadata"), field, value)


def stale_postings(spark: SparkSession, folder: str, cut_off: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Active postings not crawled since ``cut_off``; the posting table is written anew with them inactive."""
    vacancies = read_table(spark, folder, "vacancies")
    stale = materialize(MT.stale_postings(vacancies, _feed(spark, folder), cut_off), "stale-postings")
    materialize(MT.deactivate(vacancies, stale), "vacancies")
    return stale


def posting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each crawled posting with the time it was valid."""
    return history.posting_history(NZ.normalize_postings(_feed(spark, folder)))


def crawl_health(spark: SparkSession, folder: str) -> DataFrame:
    """How often each source's daily crawl fills every field, with alerts where that fell."""
    return crawls.crawl_health(_feed(spark, folder))


def posting_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """How long the postings of each role stay up, those still open counted fairly."""
    return crawls.posting_lifetimes(_feed(spark, folder))


def distinct_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Every opening once, however often it was advertised.

    Also writes which opening each posting belongs to, and the top skills
    counted over openings.
    """
    wh = _wh(spark, folder)
    found, members = openings.openings_by_posting(wh.vacancies)
    found = materialize(found, "openings")
    materialize(members, "opening-postings")
    materialize(marts.top_skills_by_role(openings.count_openings_once(wh, found)), "top-skills-by-opening")
    return found


def skill_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Skills that each role's postings ask for together, and how much more often than by chance."""
    return bundles.skill_bundles(_wh(spark, folder))


def adjusted_skill_premium(spark: SparkSession, folder: str) -> DataFrame:
    """What each skill adds to the salary with role, seniority, city and other skills held equal."""
    return salary_effects.adjusted_skill_premium(_wh(spark, folder))


def refresh_from_crawls(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed's good records, publish warehouse and marts together; return how skill demand changed."""
    run = refresh.refresh_from_crawls(_wh(spark, folder), _feed(spark, folder), fresh_dir(spark, "refresh"), IN.run_timestamp())
    return run.changes


def reparse_stored_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Derive stored postings anew from their payloads into a new snapshot; return them with what changed."""
    result = reparse.reparse_stored_payloads(_wh(spark, folder), IN.run_timestamp())
    write_snapshot(result.warehouse, fresh_dir(spark, "warehouse"))
    return result.changes


def enforce_warehouse_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows that obey the rules to a new snapshot and the others to a quarantine; count both.

    Fails if the audits still find anything in the new snapshot.
    """
    result = enforce.enforce_rules(_wh(spark, folder))
    for table, rows in result.removed.items():
        materialize(rows, f"quarantine-{table}")
    kept = Warehouse.read(spark, write_snapshot(result.warehouse, fresh_dir(spark, "warehouse")))
    findings = [AU.audit_constraints(kept).filter("violations > 0"), AU.audit_unique_keys(kept), AU.audit_foreign_keys(kept)]
    if not all(f.isEmpty() for f in findings):
        raise RuntimeError("the kept rows still break warehouse rules")
    return result.report


# --- warehouse lifecycle -----------------------------------------------------------

def bootstrap_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return LC.bootstrap_warehouse(spark, folder)


def warehouse_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return LC.warehouse_roundtrip(_wh(spark, folder), fresh_dir(spark, "snapshot"))


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    return LC.refresh_marts(_wh(spark, folder), fresh_dir(spark, "marts"))


def export_postings_json(spark: SparkSession, folder: str) -> DataFrame:
    return LC.export_postings_json(_feed(spark, folder), fresh_dir(spark, "export"))


def ingest_csv_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV exports (held as lines) into a new warehouse snapshot; report per file."""
    run_ts = IN.run_timestamp()
    records = FS.csv_records(read_table(spark, folder, "csv_feed_lines"))
    feed = materialize(FS.csv_as_feed(records, "manual", run_ts), "csv-feed")
    result = IN.ingest_feed(_wh(spark, folder), feed, run_ts)
    materialize(result.rejects, "reject-messages")
    write_snapshot(result.warehouse, fresh_dir(spark, "warehouse"))
    return result.report


# --- salary estimation ---------------------------------------------------------------

def salary_estimate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the salary model and estimate the midpoint of postings that publish none."""
    from skillgrid.plans import salary_model

    wh = _wh(spark, folder)
    trained = salary_model.train(wh)
    return salary_model.estimate_missing(wh, trained.model).withColumn(
        "holdout_rmse", F.lit(trained.holdout_rmse)
    ).withColumn("baseline_rmse", F.lit(trained.baseline_rmse))
