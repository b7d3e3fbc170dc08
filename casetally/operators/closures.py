"""Detect closures by comparing backlog exports, and build the closure ledger.

The back office does not log closures. A request counts as closed on a day when that morning's
export lists it in the request phase and the next export omits it or lists it in another phase.

Exports contain duplicate keys, and each request row counts once per matching non-request row in the
next export. This fan-out can be quadratic for a hot key, so the ``tally_`` functions return each
request row once with its count in ``COPY_COUNT_COLUMN``. Reports sum those counts; rows are
expanded only for a stored ledger.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bit_or, bitwise_not, col, expr, lit, shiftright

from casetally.operators.archive import Archive
from casetally.operators.joins import null_safe_join
from casetally.operators.rows import COPY_COUNT_COLUMN, expand_copies, union_by_name
from casetally.rules import DEFAULT_RULES, ITEM_KEY, Rules
from casetally.sources.tables import LEDGER_COLUMNS


def request_closures(
    before: DataFrame, after: DataFrame, day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per closure between two exports, with values from the earlier export."""
    return expand_copies(tally_closures(before, after, day, rules))


def request_closures_once(
    before: DataFrame, after: DataFrame, day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the request rows in ``before`` whose item has no request row in ``after``.

    Unlike :func:`request_closures`, this is unaffected by duplicates in the later export.
    """
    still_open = after.filter(rules.is_request()).select(*ITEM_KEY).distinct()
    closed = null_safe_join(
        before.filter(rules.is_request()), still_open, ITEM_KEY, "left_anti"
    )
    return _with_stage_and_date(closed, rules.request_phase, day).select(
        *LEDGER_COLUMNS
    )


def tally_closures(
    before: DataFrame, after: DataFrame, day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the closures between two exports, with row counts in ``COPY_COUNT_COLUMN``."""
    closed_keys = _closing_keys(_union_exports(before, after, rules), ITEM_KEY)
    closed = null_safe_join(
        before.filter(rules.is_request()), closed_keys, ITEM_KEY, "inner"
    )
    return _with_stage_and_date(closed, rules.request_phase, day).select(
        *LEDGER_COLUMNS, COPY_COUNT_COLUMN
    )


def closed_items(
    before: DataFrame, after: DataFrame, day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct items closed between two exports, with ``stage`` and ``closed_date``.

    This is sufficient for plan matching and needs only one aggregation.
    """
    closed_keys = _closing_keys(_union_exports(before, after, rules), ITEM_KEY)
    return _with_stage_and_date(
        closed_keys.drop(COPY_COUNT_COLUMN), rules.request_phase, day
    )


def tally_archive_closures(archive: Archive, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return closures between all consecutive exports, with row counts in ``COPY_COUNT_COLUMN``."""
    keys = (*ITEM_KEY, "export_no")
    # Emit each row twice to compare it with both the previous and next exports in a single scan.
    stacked = (
        archive.on_calendar(archive.rows)
        .withColumn("is_request", rules.is_request())
        .selectExpr(
            *ITEM_KEY, "is_request", "stack(2, export_no, false, export_no - 1, true)"
        )
        .toDF(*ITEM_KEY, "is_request", "export_no", "is_later")
    )
    requests = archive.rows.filter(
        rules.is_request() & archive.has_outcome("snapshot_date")
    )
    closed = null_safe_join(
        archive.on_calendar(requests), _closing_keys(stacked, keys), keys, "inner"
    )
    closures = _with_stage_and_date(closed, rules.request_phase, col("snapshot_date"))
    return closures.select(*LEDGER_COLUMNS, COPY_COUNT_COLUMN)


def archive_closed_items(archive: Archive, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per closed item and ``closed_date`` across the whole archive."""
    steps = archive.steps(
        archive.rows, ITEM_KEY, request=rules.is_request(), other=~rules.is_request()
    )
    closed = steps.filter("request AND (other_next OR NOT request_next)")
    with_dates = archive.on_calendar(closed, by="export_no")
    closures = _with_stage_and_date(
        with_dates, rules.request_phase, col("snapshot_date")
    )
    return closures.select(*ITEM_KEY, "stage", "closed_date")


def archive_closed_portfolios(
    archive: Archive, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`archive_closed_items`, with one row per ``portfolio`` of the item's requests."""
    flags = {"request": rules.is_request(), "other": ~rules.is_request()}
    packed = archive.pack(archive.rows, (*ITEM_KEY, "portfolio"), **flags)
    request_mask, other_mask = (
        bit_or(flag).over(Window.partitionBy(*ITEM_KEY, "block")) for flag in flags
    )
    exit_mask = shiftright(other_mask.bitwiseOR(bitwise_not(request_mask)), 1)
    closure_mask = (
        col("request").bitwiseAND(exit_mask).bitwiseAND(archive.outcome_mask())
    )
    closed = packed.withColumn("closes", closure_mask).filter("closes != 0")
    closures = archive.on_calendar(
        archive.unpack(closed, "closes").filter("closes"), by="export_no"
    )
    return closures.select(
        *ITEM_KEY, "portfolio", col("snapshot_date").alias("closed_date")
    )


def follow_up_closures(
    follow_ups: DataFrame, day: date | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert follow-ups to ledger rows dated ``day`` (default ``file_day``), keeping all fields."""
    if day is not None:
        return _with_stage_and_date(follow_ups, rules.follow_up_stage, day)
    return _with_stage_and_date(
        follow_ups, rules.follow_up_stage, col("file_day")
    ).drop("file_day")


def build_closure_ledger(
    closures: DataFrame,
    follow_ups: DataFrame,
    day: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Union closures (tallied or expanded) with follow-ups, keeping any extra follow-up columns."""
    follow_up_rows = follow_up_closures(follow_ups, day, rules)
    if COPY_COUNT_COLUMN in closures.columns:
        follow_up_rows = follow_up_rows.withColumn(COPY_COUNT_COLUMN, lit(1))
    return union_by_name(closures, follow_up_rows)


def _union_exports(before: DataFrame, after: DataFrame, rules: Rules) -> DataFrame:
    is_request = rules.is_request().alias("is_request")
    before_rows = before.select(*ITEM_KEY, is_request, lit(False).alias("is_later"))
    return before_rows.union(after.select(*ITEM_KEY, is_request, lit(True)))


def _closing_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of closed items, with the number of closures per request row."""
    # The sum is null for a key missing from the later export, which counts as one closure.
    closures_per_row = expr(
        "coalesce(sum(int(NOT is_request)) FILTER (WHERE is_later), 1)"
    )
    return (
        df.filter("is_later OR is_request")
        .groupBy(*keys)
        .agg(
            expr("bool_or(NOT is_later) AS requested"),
            closures_per_row.alias(COPY_COUNT_COLUMN),
        )
        .filter(f"requested AND {COPY_COUNT_COLUMN} > 0")
        .drop("requested")
    )


def _with_stage_and_date(df: DataFrame, stage: str, day: date | Column) -> DataFrame:
    return df.withColumns({"stage": lit(stage), "closed_date": lit(day)})
