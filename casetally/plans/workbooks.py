"""Workbook import and export pipelines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetally.jobs import consolidation, workbooks
from casetally.operators import closures, work_plan
from casetally.operators.rows import expand_copies
from casetally.plans.defaults import for_plan_day, resolve_output_folder, read_archive
from casetally.rules import ITEM_KEY
from casetally.sources.headers import EXTRACT_HEADERS, LEDGER_HEADERS
from casetally.sources.intake import READ_COLUMNS, TypedIngestion
from casetally.sources.tables import (
    LEDGER_COLUMNS,
    PLAN_COLUMNS,
    read_table,
    read_tables,
)
from casetally.sources.workbook_reader import (
    split_workbooks,
    read_sheets,
    workbook_files,
)
from casetally.sources.workbook_writer import DATA_ROWS_PER_SHEET, part_number

_SOURCE_ROW_KEY = ("file_id", "sheet_row")


def workbook_intake_check(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate that each delivered workbook is readable and complete, and count its rows."""
    return workbooks.validate_files(
        _read_deliveries(spark, folder), resolve_output_folder(spark, output)
    )


def office_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each office's deliveries and the false closures that missing data would cause."""
    return TypedIngestion(_read_deliveries(spark, folder)).readiness()


def workbook_backlog_import(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import the key and detail columns of all backlog workbooks into one typed table."""
    detail_columns = (
        "portfolio",
        "request_type",
        "phase",
        "team",
        "assignee",
        "due_date",
    )
    kinds = ["backlog_prev", "backlog_curr"]
    columns = [*_SOURCE_ROW_KEY, "kind", *ITEM_KEY, *detail_columns]
    output = resolve_output_folder(spark, output)
    return workbooks.import_rows(
        _read_deliveries(spark, folder), output, kinds, columns
    )


def workbook_plan_import(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import all plan workbooks into one typed table, keeping source file IDs and row numbers."""
    output = resolve_output_folder(spark, output)
    columns = [*_SOURCE_ROW_KEY, *PLAN_COLUMNS]
    return workbooks.import_rows(
        _read_deliveries(spark, folder), output, ["work_plan"], columns
    )


def workbook_follow_up_import(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import all follow-up workbooks into one typed table, with extra columns in a map."""
    output = resolve_output_folder(spark, output)
    columns = [*_SOURCE_ROW_KEY, *READ_COLUMNS["follow_ups"], "extras"]
    return workbooks.import_rows(
        _read_deliveries(spark, folder), output, ["follow_ups"], columns
    )


@for_plan_day
def workbook_closure_ledger(
    spark: SparkSession, folder: str, day: date, output: str | None = None
) -> DataFrame:
    """Build the day's ledger from each office's latest valid workbooks."""
    output = resolve_output_folder(spark, output)
    ingestion = workbooks.ingest_deliveries(
        _read_deliveries(spark, folder), output, workbooks.LEDGER_KINDS
    )
    return workbooks.store_ledger(ingestion, output, day).select(*LEDGER_COLUMNS)


@for_plan_day
def workbook_daily_run(
    spark: SparkSession, folder: str, day: date, output: str | None = None
) -> DataFrame:
    """Run the daily job end to end, from office workbooks to ledger and extract workbooks."""
    output = resolve_output_folder(spark, output)
    return workbooks.run_daily_from_workbooks(
        _read_deliveries(spark, folder), output, day
    )


def workbook_consolidation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge office workbooks into one per kind, preserving all cells, and read the result back."""
    return consolidation.consolidate(
        _read_deliveries(spark, folder), resolve_output_folder(spark, output)
    )


def ledger_workbook_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the ledger as one workbook per archived day and read the result back."""
    closed_df = expand_copies(
        closures.tally_archive_closures(read_archive(spark, folder))
    )
    ledger_df = closures.build_closure_ledger(
        closed_df, read_table(spark, folder, "follow_up_history")
    )
    output_paths = workbooks.export_ledger(
        ledger_df, resolve_output_folder(spark, output)
    )
    headers = {name: LEDGER_HEADERS.get(name, name) for name in ledger_df.columns}
    workbooks_df = split_workbooks(workbook_files(spark, *output_paths))
    return read_sheets(workbooks_df, headers).drop("file_name", "sheet_row")


@for_plan_day
def extract_workbook_export(
    spark: SparkSession, folder: str, day: date, output: str | None = None
) -> DataFrame:
    """Export the two portfolio extracts as workbooks sorted by due date and read them back."""
    plan_df, prev_df, curr_df = read_tables(
        spark, folder, "work_plan", "backlog_prev", "backlog_curr"
    )
    closed_df = closures.closed_items(prev_df, curr_df, day)
    extracts_df = work_plan.portfolio_extracts(
        work_plan.normalize_plan(plan_df, day), closed_df, day
    )
    output_paths = workbooks.export_extracts(
        extracts_df, resolve_output_folder(spark, output)
    )

    headers = {name: EXTRACT_HEADERS[name] for name in workbooks.EXTRACT_COLUMNS}
    line_no = (
        (part_number("file_name") - 1) * DATA_ROWS_PER_SHEET + col("sheet_row") - 1
    )
    workbooks_df = split_workbooks(workbook_files(spark, *output_paths))
    return read_sheets(workbooks_df, headers, fractions=True).select(
        "portfolio",
        line_no.alias("line_no"),
        *(name for name in headers if name != "portfolio")
    )


def _read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbook_files")
