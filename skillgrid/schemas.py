"""Fixed schemas of the warehouse tables and of the normalised posting."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
}


def _ddl(text: str) -> T.StructType:
    """StructType from a flat 'name TYPE, ...' list (no running session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", text):
        name, kind = part.strip().split(" ", 1)
        kind = kind.strip().upper()
        decimal = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", kind)
        dtype = T.DecimalType(int(decimal[1]), int(decimal[2])) if decimal else _SIMPLE[kind]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


ROLES = _ddl(
    "id BIGINT, role_code STRING, role_name STRING, role_group STRING, created_at TIMESTAMP"
)

SKILLS = _ddl(
    "id BIGINT, skill_name STRING, skill_slug STRING, skill_category STRING, "
    "is_active BOOLEAN, created_at TIMESTAMP"
)

VACANCIES = _ddl(
    "id BIGINT, source_name STRING, source_vacancy_id STRING, role_id BIGINT, title STRING, "
    "company_name STRING, city STRING, country STRING, seniority_level STRING, "
    "employment_type STRING, work_format STRING, description_text STRING, vacancy_url STRING, "
    "published_at TIMESTAMP, collected_at TIMESTAMP, is_active BOOLEAN, created_at TIMESTAMP, "
    "updated_at TIMESTAMP"
)

# salary_info as it is stored; salary_mid is derived from the bounds (see
# functions.numeric.salary_midpoint) and added when a snapshot is written.
SALARIES = _ddl(
    "vacancy_id BIGINT, salary_from DECIMAL(12,2), salary_to DECIMAL(12,2), currency_code STRING, "
    "gross_type STRING, salary_period STRING, salary_comment STRING, created_at TIMESTAMP"
)

SALARIES_WITH_MID = _ddl(
    "vacancy_id BIGINT, salary_from DECIMAL(12,2), salary_to DECIMAL(12,2), salary_mid DECIMAL(12,2), "
    "currency_code STRING, gross_type STRING, salary_period STRING, salary_comment STRING, "
    "created_at TIMESTAMP"
)

LINKS = _ddl(
    "vacancy_id BIGINT, skill_id BIGINT, is_required BOOLEAN, match_source STRING, created_at TIMESTAMP"
)

RAW_METADATA = _ddl(
    "id BIGINT, vacancy_id BIGINT, source_name STRING, source_url STRING, source_payload STRING, "
    "parser_version STRING, http_status INT, checksum STRING, collected_at TIMESTAMP, created_at TIMESTAMP"
)

# Warehouse table name -> stored schema.
WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "vacancies": VACANCIES,
    "salary_info": SALARIES,
    "vacancy_skills": LINKS,
    "raw_source_metadata": RAW_METADATA,
    "job_roles": ROLES,
    "skill_catalog": SKILLS,
}

POSTING_FEED = _ddl(
    "file_name STRING, row_no BIGINT, file_layout STRING, source_name STRING, "
    "collected_at TIMESTAMP, payload STRING"
)

CSV_FEED_LINES = _ddl("file_name STRING, line_no BIGINT, line STRING")

SKILL_ENTRY = _ddl(
    "slug STRING, name STRING, category STRING, is_required BOOLEAN, match_source STRING"
)

SALARY_RECORD = _ddl(
    "salary_from DECIMAL(12,2), salary_to DECIMAL(12,2), currency_code STRING, "
    "gross_type STRING, salary_period STRING"
)

ROLE_RECORD = _ddl("code STRING, name STRING, group STRING")
