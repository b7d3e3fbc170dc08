"""Jobs that ingest the offices' Excel workbooks or export data to workbooks."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    map_from_arrays,
    map_keys,
)
from pyspark.sql.types import StringType

from casetally.functions.cells import truncate_for_cell, to_stored_cell
from casetally.functions.constants import array_literal
from casetally.functions.dates import yesterday
from casetally.jobs import daily
from casetally.operators.work_plan import normalize_plan, portfolio_extracts
from casetally.rules import DEFAULT_RULES, Rules
from casetally.session import run_concurrently
from casetally.sources import xlsx
from casetally.sources.headers import EXTRACT_HEADERS, LEDGER_HEADERS
from casetally.sources.intake import FileValidator, TypedIngestion
from casetally.sources.parquet import store
from casetally.sources.tables import PLAN_COLUMNS
from casetally.sources.workbook_writer import DATA_ROWS_PER_SHEET, write_workbooks

LEDGER_KINDS = ("backlog_prev", "backlog_curr", "follow_ups")
EXTRACT_COLUMNS = (*PLAN_COLUMNS, "closed_case_id", "status")


def validate_files(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/quarantine`` with rejected files and return every file's status."""
    validator = FileValidator(deliveries)
    store(validator.quarantine(), output_dir, "quarantine")
    return validator.files()


def ingest_deliveries(
    deliveries: DataFrame, output_dir: str, kinds: Sequence[str] = ()
) -> TypedIngestion:
    """Validate deliveries, optionally filtered by kind, and overwrite ``<output_dir>/quarantine``."""
    ingestion = TypedIngestion(
        deliveries.filter(col("kind").isin(*kinds)) if kinds else deliveries
    )
    store(ingestion.quarantine(), output_dir, "quarantine")
    return ingestion


def import_rows(
    deliveries: DataFrame,
    output_dir: str,
    kinds: Sequence[str],
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Overwrite ``<output_dir>/rows`` with the typed rows of the given kinds and return them."""
    return store(
        ingest_deliveries(deliveries, output_dir, kinds).rows().select(*columns),
        output_dir,
        "rows",
    )


def store_ledger(
    ingestion: TypedIngestion,
    output_dir: str,
    day: date,
    options: daily.ReportOptions = daily.DEFAULT_OPTIONS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite a day's ledger from each office's latest valid workbooks; return the stored rows."""
    backlog_prev, backlog_curr, follow_ups = (
        ingestion.table(kind) for kind in LEDGER_KINDS
    )
    return daily.store_ledger(
        backlog_prev, backlog_curr, follow_ups, output_dir, day, options, rules
    )


def run_daily_from_workbooks(
    deliveries: DataFrame,
    output_dir: str,
    day: date | None = None,
    options: daily.ReportOptions = daily.DEFAULT_OPTIONS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the daily job with workbook input and output, and return the union of the six reports.

    Writes ``quarantine``, ``readiness``, ``ledger``, ``workbooks`` and ``reports`` under
    ``output_dir``.
    """
    day = day or yesterday()
    ingestion = ingest_deliveries(deliveries, output_dir)
    ledger = store_ledger(ingestion, output_dir, day, options, rules)
    plan = normalize_plan(ingestion.table("work_plan"), day, rules)
    reports, *_ = run_concurrently(
        deliveries.sparkSession,
        lambda: daily.write_reports(plan, ledger, output_dir, day, options, rules),
        lambda: store(ingestion.readiness(rules), output_dir, "readiness"),
        lambda: export_ledger(ledger, output_dir, days=[day]),
        lambda: export_extracts(
            portfolio_extracts(plan, ledger, day, rules), output_dir, rules
        ),
    )
    return daily.union_reports(reports)


def export_ledger(
    ledger: DataFrame,
    output_dir: str,
    days: Collection[date] = (),
    rows_per_sheet: int = DATA_ROWS_PER_SHEET,
) -> list[str]:
    """Write ``<output_dir>/workbooks/closures_<day>.xlsx`` per ledger day and return the files.

    Each of ``days`` gets a workbook even if it has no rows. Every key of the ``extras`` map becomes
    a separate column, typed according to ``extra_numbers``. Text is truncated to the cell size
    limit and timestamps to whole seconds, since the stored ledger retains the full values.
    """
    fields = [
        field
        for field in ledger.schema
        if field.name not in ("extras", "extra_numbers")
    ]
    headers = {
        field.name: LEDGER_HEADERS.get(field.name, field.name) for field in fields
    }
    cells = {f.name: truncate_for_cell(col(f"`{f.name}`"), f.dataType) for f in fields}
    for index, header in enumerate(_extra_headers(ledger)):
        cell = to_stored_cell(
            truncate_for_cell(col("extras")[header], StringType()), StringType()
        )
        if "extra_numbers" in ledger.columns:
            cell = coalesce(col("extra_numbers")[header], cell)
        headers[f"extra {index}"], cells[f"extra {index}"] = header, cell
    return write_workbooks(
        ledger.withColumns(cells),
        f"{output_dir}/workbooks",
        concat_ws("_", lit("closures"), "closed_date"),
        headers,
        [desc("stage"), *(col(f"`{name}`") for name in headers)],
        always=[f"closures_{day}" for day in days],
        rows_per_sheet=rows_per_sheet,
    )


def export_extracts(
    extracts: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    rows_per_sheet: int = DATA_ROWS_PER_SHEET,
) -> list[str]:
    """Write each portfolio's extract to ``<output_dir>/workbooks``, earliest due date first.

    Values are written unchanged, so text that cannot be stored in a cell fails the export.
    """
    portfolios = list(rules.extract_names)
    workbook_names = list(rules.extract_names.values())
    return write_workbooks(
        extracts,
        f"{output_dir}/workbooks",
        map_from_arrays(array_literal(portfolios), array_literal(workbook_names))[
            col("portfolio")
        ],
        {name: EXTRACT_HEADERS[name] for name in EXTRACT_COLUMNS},
        [asc_nulls_last("due_date"), "row_seq"],
        always=workbook_names,
        ordered_across_files=True,
        rows_per_sheet=rows_per_sheet,
    )


def _extra_headers(ledger: DataFrame) -> list[str]:
    """Return the sorted ``extras`` keys, up to the sheet column limit; more would fail the export."""
    if "extras" not in ledger.columns:
        return []
    keys = ledger.select(explode(map_keys("extras"))).distinct()
    return sorted(row[0] for row in keys.take(xlsx.MAX_SHEET_COLUMNS))
