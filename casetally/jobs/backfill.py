"""Backfill the closure ledger from the archive in resumable batches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from casetally.functions.dates import is_in_dates
from casetally.operators.archive import Archive, distinct_days
from casetally.operators.closures import build_closure_ledger, tally_archive_closures
from casetally.operators.rows import expand_copies
from casetally.rules import DEFAULT_RULES, Rules
from casetally.sources.ledger import Ledger
from casetally.sources.tables import LEDGER_COLUMNS, build_schema_ddl


def backfill_ledger(
    history: DataFrame,
    follow_ups: DataFrame,
    output: str,
    first_day: date = date.min,
    last_day: date = date.max,
    days_per_batch: int = 31,
    rules: Rules = DEFAULT_RULES,
) -> list[date]:
    """Write the unfinished ledger days in a date range (default: all) and return the days written.

    A day is marked finished only after its rows are written. Days on or after the last export are
    written with their follow-ups but stay unfinished, since their closures need a future export.
    """
    archive = Archive(history)
    ledger = Ledger(history.sparkSession, output)
    source_days = {*archive.days, *distinct_days(follow_ups, "file_day")}
    pending_days = sorted(
        day
        for day in source_days - ledger.finished_days()
        if first_day <= day <= last_day
    )
    last_export_day = max(archive.days, default=date.min)
    for start in range(0, len(pending_days), days_per_batch):
        batch_days = pending_days[start : start + days_per_batch]
        ledger.replace_days(
            _build_ledger_for_days(batch_days, archive, follow_ups, rules), batch_days
        )
        for day in batch_days:
            if day < last_export_day:
                ledger.mark_finished(day)
    return pending_days


def ledger_schema(follow_ups: DataFrame) -> StructType:
    """Return the schema of a ledger backfilled with the given follow-up lists."""
    empty_closures = follow_ups.sparkSession.createDataFrame(
        [], build_schema_ddl(LEDGER_COLUMNS)
    )
    return build_closure_ledger(empty_closures, follow_ups).schema


def _build_ledger_for_days(
    days: Sequence[date], archive: Archive, follow_ups: DataFrame, rules: Rules
) -> DataFrame:
    closures = tally_archive_closures(archive.covering(days[0], days[-1]), rules)
    closures = expand_copies(closures.filter(is_in_dates("closed_date", days)))
    return build_closure_ledger(
        closures, follow_ups.filter(is_in_dates("file_day", days)), rules=rules
    )
