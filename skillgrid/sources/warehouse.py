"""The six-table posting warehouse as DataFrames, and its Parquet snapshots.

A warehouse folder holds one Parquet dataset per table (``<name>.parquet``).
Tables are read with their fixed schemas, so a column that drifted in type
fails loudly instead of propagating, and only the columns a query selects are
read from disk.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid import schemas
from skillgrid.functions.numeric import salary_midpoint
from skillgrid.sources import control

SNAPSHOT_MARKER = "_SNAPSHOT_COMPLETE"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a warehouse folder (or any table of the data folder) by name."""
    schema = schemas.WAREHOUSE_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Warehouse:
    vacancies: DataFrame
    salary_info: DataFrame
    vacancy_skills: DataFrame
    raw_source_metadata: DataFrame
    job_roles: DataFrame
    skill_catalog: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Warehouse":
        return cls(**{name: read_table(spark, folder, name) for name in schemas.WAREHOUSE_TABLES})

    @classmethod
    def empty(cls, spark: SparkSession) -> "Warehouse":
        return cls(
            **{name: spark.createDataFrame([], schema) for name, schema in schemas.WAREHOUSE_TABLES.items()}
        )

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **tables: DataFrame) -> "Warehouse":
        return replace(self, **tables)

    def salaries_with_mid(self) -> DataFrame:
        """salary_info with the derived salary_mid column, in stored column order."""
        return self.salary_info.select(
            "vacancy_id",
            "salary_from",
            "salary_to",
            salary_midpoint().alias("salary_mid"),
            "currency_code",
            "gross_type",
            "salary_period",
            "salary_comment",
            "created_at",
        )


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a table's columns to its fixed schema, in order."""
    schema = schemas.WAREHOUSE_TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_snapshot(warehouse: Warehouse, folder: str) -> str:
    """Write all six tables into a new snapshot folder and mark it complete last.

    Readers only trust folders that carry the marker, so a run that fails half
    way leaves the previous snapshot as the readable one.  ``folder`` must not
    exist yet or be empty; existing data is never overwritten.
    """
    tables = warehouse.tables()
    for name, df in tables.items():
        out = conform(df, name)
        if name == "salary_info":
            out = replace(warehouse, salary_info=out).salaries_with_mid()
        out.write.mode("errorifexists").parquet(table_path(folder, name))
    control.write_record(
        warehouse.vacancies.sparkSession, f"{folder}/{SNAPSHOT_MARKER}", {"tables": sorted(tables)}
    )
    return folder


def read_snapshot(spark: SparkSession, folder: str) -> Warehouse:
    """Read a snapshot written by :func:`write_snapshot`; refuses incomplete ones."""
    if not control.exists(spark, f"{folder}/{SNAPSHOT_MARKER}"):
        raise FileNotFoundError(f"no complete warehouse snapshot in {folder}")
    return Warehouse.read(spark, folder)
