"""Input table schemas, and readers that validate against them."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# A column has the same type in every table that contains it.
COLUMN_TYPES = {
    "case_id": "bigint",
    "entry_ts": "timestamp_ntz",
    "filing_no": "string",
    "portfolio": "string",
    "request_type": "string",
    "demand_type": "string",
    "phase": "string",
    "team": "string",
    "assignee": "string",
    "due_date": "date",
    "snapshot_date": "date",
    "row_seq": "bigint",
    "plan_date": "date",
    "done_ts": "timestamp_ntz",
    "channel": "string",
    "note": "string",
    "file_day": "date",
    "stage": "string",
    "closed_date": "date",
    "closed_case_id": "bigint",
    "status": "string",
    "registry_id": "bigint",
    "parent_case_id": "bigint",
    "file_id": "bigint",
    "file_name": "string",
    "kind": "string",
    "received_ts": "timestamp_ntz",
    "file_bytes": "binary",
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has a column of the wrong type."""


@dataclass(frozen=True)
class TableSchema:
    """A table's required and optional columns. Extra columns are not validated."""

    required: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.required + self.optional


_ASSIGNMENT_COLUMNS = ("phase", "team", "assignee")
_BACKLOG_COLUMNS = ("case_id", "entry_ts", "filing_no", *_ASSIGNMENT_COLUMNS)
_DETAIL_COLUMNS = ("portfolio", "request_type", "due_date")
_FOLLOW_UP_COLUMNS = ("case_id", "entry_ts", "portfolio", *_ASSIGNMENT_COLUMNS)

PLAN_COLUMNS = (
    "case_id",
    "portfolio",
    "request_type",
    "demand_type",
    "phase",
    "team",
    "entry_ts",
    "due_date",
    "plan_date",
    "assignee",
)
LEDGER_COLUMNS = (
    "case_id",
    "portfolio",
    "request_type",
    "phase",
    "team",
    "entry_ts",
    "due_date",
    "assignee",
    "stage",
    "closed_date",
)

TABLE_SCHEMAS = {
    "backlog_prev": TableSchema(_BACKLOG_COLUMNS + _DETAIL_COLUMNS),
    "backlog_curr": TableSchema(_BACKLOG_COLUMNS, optional=_DETAIL_COLUMNS),
    "backlog_history": TableSchema(
        (*_BACKLOG_COLUMNS, *_DETAIL_COLUMNS, "snapshot_date")
    ),
    "follow_ups": TableSchema((), optional=_FOLLOW_UP_COLUMNS),
    "follow_up_history": TableSchema(
        ("file_day",), (*_FOLLOW_UP_COLUMNS, "done_ts", "channel", "note")
    ),
    "work_plan": TableSchema(("row_seq", *PLAN_COLUMNS)),
    "case_registry": TableSchema(
        ("entry_ts",),
        optional=("registry_id", "case_id", "portfolio", "parent_case_id"),
    ),
    "workbook_files": TableSchema(
        ("file_id", "file_name", "kind", "file_bytes"), optional=("received_ts",)
    ),
}


def build_schema_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given standard columns."""
    return ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in columns)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` (a file or partitioned folder) and validate its schema."""
    return validate_schema(spark.read.parquet(f"{folder}/{table}.parquet"), table)


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read and validate several tables from one folder."""
    return [read_table(spark, folder, table) for table in tables]


def validate_schema(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` if it matches the table's schema, or raise an error listing every mismatch.

    Reading with an explicit schema would silently fill a missing column with nulls, and an export
    without its key column would look like a mass closure.
    """
    schema = TABLE_SCHEMAS[table]
    actual_types = dict(df.dtypes)
    errors = [
        f"column {name} is missing"
        for name in schema.required
        if name not in actual_types
    ]
    errors += [
        f"column {name} is {actual_types[name]}, not {COLUMN_TYPES[name]}"
        for name in schema.columns
        if name in actual_types and actual_types[name] != COLUMN_TYPES[name]
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df
