"""Ingest delivered workbooks as typed rows, quarantining invalid data so it cannot fail a job."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_keys,
    regexp_extract,
    try_element_at,
    when,
)

from casetally.functions.constants import array_literal
from casetally.operators.joins import null_safe_join
from casetally.operators.rows import union_by_name
from casetally.rules import DEFAULT_RULES, ITEM_KEY, Rules
from casetally.sources.headers import INPUT_HEADERS
from casetally.sources.scratch import materialize
from casetally.sources.tables import COLUMN_TYPES, TABLE_SCHEMAS, build_schema_ddl
from casetally.sources.workbook_reader import (
    cells_with_types,
    join_sorted_names,
    sheet_records,
    raw_cell_text,
    typed_cell,
)

# Each workbook kind follows the schema of the input table of that name. Follow-ups have no
# required headers and keep all their columns; for other kinds, only required columns are read.
READ_COLUMNS = {
    "backlog_prev": TABLE_SCHEMAS["backlog_prev"].required,
    "backlog_curr": TABLE_SCHEMAS["backlog_curr"].required,
    "work_plan": tuple(
        name for name in TABLE_SCHEMAS["work_plan"].required if name != "row_seq"
    ),
    "follow_ups": TABLE_SCHEMAS["follow_ups"].optional,
}
_FIXED_SCHEMA_KINDS = ["backlog_prev", "backlog_curr", "work_plan"]

_SOURCE_COLUMNS = ("file_id", "file_name", "kind", "sheet_row")
_SOURCE_SCHEMA = "file_id bigint, file_name string, kind string, sheet_row int"
ROW_SCHEMA = (
    f"{_SOURCE_SCHEMA}, {build_schema_ddl(INPUT_HEADERS)}, extras map<string,string>"
)
QUARANTINE_SCHEMA = (
    f"{_SOURCE_SCHEMA}, reason string, cells map<string,string>, file_bytes binary"
)


class FileValidator:
    """Validates deliveries at the file level, without loading any cells below the header row."""

    def __init__(self, deliveries_df: DataFrame):
        self.records = materialize(self._checked(deliveries_df), "intake")

    def files(self) -> DataFrame:
        """Return one row per delivery, with its status: accepted, missing_columns or unreadable."""
        return self.records.filter("sheet_row IS NULL").select(
            "file_id", "file_name", "kind", "status", "missing_headers", "data_rows"
        )

    def quarantine(self) -> DataFrame:
        """Return rejected files (with bytes) and rows (with cells), and the rejection reasons."""
        rejected_df = self.records.filter("reason IS NOT NULL")
        return rejected_df.select(*_SOURCE_COLUMNS, "reason", "cells", "file_bytes")

    def current_records(self) -> DataFrame:
        """Return the valid records from the latest accepted delivery of each file name."""
        accepted_df = self.files().filter("status = 'accepted'")
        latest_df = accepted_df.groupBy("file_name").agg(
            F.max("file_id").alias("file_id")
        )
        return self.records.filter("reason IS NULL").join(
            latest_df, "file_id", "left_semi"
        )

    def _checked(self, deliveries_df: DataFrame) -> DataFrame:
        return _validate_files(deliveries_df, wanted=array_literal([]))


class RawIngestion(FileValidator):
    """Ingests deliveries with all their raw ``cells``, without row-level validation."""

    def _checked(self, deliveries_df: DataFrame) -> DataFrame:
        return _validate_files(deliveries_df, wanted=None, keep_repeats=False)


class TypedIngestion(FileValidator):
    """Ingests deliveries as typed, validated rows."""

    def rows(self) -> DataFrame:
        """Return valid rows from all accepted deliveries; ``extras`` holds extra cells as text."""
        valid_df = self.records.filter("sheet_row IS NOT NULL AND reason IS NULL")
        return valid_df.select(*_SOURCE_COLUMNS, *INPUT_HEADERS, "extras")

    def table(self, kind: str) -> DataFrame:
        """Build the input table for ``kind`` from the latest accepted delivery of each file name.

        Follow-ups also have ``extras``, with the types of non-text extras in ``extra_numbers``.
        """
        df = self._current_rows.filter(col("kind") == kind)
        if kind == "work_plan":
            row_seq = col("file_id").cast("decimal(19)") * (1 << 31) + col("sheet_row")
            return df.select(row_seq.alias("row_seq"), *READ_COLUMNS[kind])
        extra_columns = (
            [] if kind in _FIXED_SCHEMA_KINDS else ["extras", "extra_numbers"]
        )
        return df.select(*READ_COLUMNS[kind], *extra_columns)

    def readiness(self, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Count deliveries and ``current_rows`` per kind and office (the file's parent folder).

        ``gap`` is true if no delivery was accepted or the current backlog snapshot is empty. In
        that case, ``requests_at_risk`` counts the office's requests that the ledger would close
        because they are missing from every office's current snapshot.
        """
        office = regexp_extract("file_name", r"(?s)(.*)/", 1).alias("office")
        kind = col("kind")
        current_df = self._current_rows
        is_known_kind = kind.isin(*READ_COLUMNS)
        requests_df = current_df.filter((kind == "backlog_prev") & rules.is_request())
        backlog_keys_df = self.table("backlog_curr").select(*ITEM_KEY).distinct()
        unmatched_df = null_safe_join(
            requests_df, backlog_keys_df, ITEM_KEY, "left_anti"
        )
        combined_df = union_by_name(
            self.files().select(
                office, explode(array_literal(READ_COLUMNS)).alias("kind")
            ),
            self.files().filter(is_known_kind).select(office, "kind", "status"),
            current_df.filter(is_known_kind).select(office, "kind", "sheet_row"),
            unmatched_df.select(
                office, expr("'backlog_curr' AS kind"), expr("1 AS vanished")
            ),
        )
        has_gap = expr("accepted = 0 OR kind = 'backlog_curr' AND current_rows = 0")
        return (
            combined_df.groupBy("office", "kind")
            .agg(
                count_if(col("status") == "accepted").alias("accepted"),
                count_if(col("status") != "accepted").alias("refused"),
                count("sheet_row").alias("current_rows"),
                count("vanished").alias("vanished"),
            )
            .withColumn("gap", has_gap)
            .withColumn("requests_at_risk", expr("if(gap, vanished, 0)"))
            .drop("vanished")
        )

    @cached_property
    def _current_rows(self) -> DataFrame:
        return materialize(
            self.current_records().dropna(subset="sheet_row"), "current-rows"
        )

    def _checked(self, deliveries_df: DataFrame) -> DataFrame:
        selected_headers = when(
            col("kind").isin(_FIXED_SCHEMA_KINDS),
            _headers_for_kinds(_FIXED_SCHEMA_KINDS),
        )
        return _with_row_errors(
            _with_typed_values(_validate_files(deliveries_df, selected_headers))
        )


def _validate_files(
    deliveries_df: DataFrame, wanted: Column | None, **options: bool
) -> DataFrame:
    """Parse files into records with file-level ``status``, ``missing_headers`` and ``reason``."""
    required = _headers_for_kinds(_FIXED_SCHEMA_KINDS)
    missing = when(
        isnull("sheet_row"),
        join_sorted_names(array_except(required, map_keys("cells"))),
    )
    status = (
        when(isnotnull("damage"), "unreadable")
        .when(isnotnull("missing_headers"), "missing_columns")
        .otherwise("accepted")
    )
    reason = coalesce(
        concat(lit("unreadable file: "), "damage"),
        concat(lit("missing columns: "), "missing_headers"),
    )
    return (
        sheet_records(deliveries_df, required, wanted, **options)
        .withColumn("missing_headers", missing)
        .withColumns({"status": status, "reason": reason})
        .drop("damage")
    )


def _with_typed_values(records_df: DataFrame) -> DataFrame:
    """Filter ``cells`` to those read for the record's kind and parse them into typed columns."""
    extra_cells = map_filter(
        "cells", lambda header, _: ~array_contains("wanted", header)
    )
    cell_columns = {
        "all_cells": col("cells"),
        "cells": map_filter(
            "cells", lambda header, _: array_contains("wanted", header)
        ),
        "extras": when(~col("kind").isin(_FIXED_SCHEMA_KINDS), extra_cells),
    }
    typed_columns = {
        name: typed_cell(INPUT_HEADERS[name], COLUMN_TYPES[name])
        for name in INPUT_HEADERS
    }
    typed_columns["extra_numbers"] = cells_with_types(
        map_filter(
            "extras", lambda header, _: isnotnull(try_element_at("formats", header))
        )
    )
    with_headers_df = records_df.withColumn("wanted", _headers_for_kinds(READ_COLUMNS))
    return (
        with_headers_df.withColumns(cell_columns)
        .withColumns(typed_columns)
        .drop("wanted", "formats", "day_zero")
    )


def _with_row_errors(records_df: DataFrame) -> DataFrame:
    """Add a ``reason`` to invalid rows. Only rejected records keep their cells, for debugging."""
    unreadable_headers = [
        when(isnull(name) & isnotnull(raw_cell_text(header)), header)
        for name, header in INPUT_HEADERS.items()
        if COLUMN_TYPES[name] != "string"
    ]
    parse_error = concat(
        lit("unreadable cells: "), join_sorted_names(array(*unreadable_headers))
    )
    return (
        records_df.withColumn("reason", coalesce("reason", parse_error))
        .withColumn("cells", when(isnotnull("reason"), col("all_cells")))
        .drop("all_cells")
    )


def _headers_for_kinds(kinds: Iterable[str]) -> Column:
    """Return the headers to read for a record's kind, or an empty array if not in ``kinds``."""
    branches = [
        when(
            col("kind") == kind,
            array_literal(map(INPUT_HEADERS.get, READ_COLUMNS[kind])),
        )
        for kind in kinds
    ]
    return coalesce(*branches, array())
