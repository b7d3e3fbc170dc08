"""Normalize and deduplicate the work plan, and match its rows against the closure ledger."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, struct, unix_date, when

from casetally.operators.archive import Archive
from casetally.operators.closures import archive_closed_items
from casetally.operators.joins import with_match_flag
from casetally.operators.rows import (
    keep_first_per_key,
    add_global_row_number,
    union_by_name,
)
from casetally.rules import DEFAULT_RULES, PLAN_SLOT_KEY, REQUEST_KEY, Rules
from casetally.sources.tables import PLAN_COLUMNS


def recode_plan(plan: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select the plan columns and map portfolios and phases to their reporting names."""
    return rules.rename_phases(
        rules.merge_portfolios(plan.select("row_seq", *PLAN_COLUMNS))
    )


def normalize_plan(
    plan: DataFrame, day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the recoded plan through ``day``, dropping future and undated rows."""
    return recode_plan(plan.filter(col("plan_date") <= day), rules)


def dedup_precedence() -> list[Column]:
    """Return the deduplication sort keys in priority order, to be sorted descending, nulls last.

    They prefer the greatest phase, then the earliest deadline, then the first row in the source.
    """
    return [col("phase"), -unix_date("due_date"), -1 - col("row_seq")]


def top_ranked_row(*columns: str) -> Column:
    """Build an aggregate that returns a struct of ``columns`` from the top-ranked duplicate."""
    return F.max(struct(*dedup_precedence(), struct(*columns).alias("winner")))[
        "winner"
    ]


def deduplicate_plan(plan: DataFrame) -> DataFrame:
    """Keep the top-ranked row per plan slot, ranking across all phases and portfolios."""
    return keep_first_per_key(
        plan, PLAN_SLOT_KEY, [key.desc_nulls_last() for key in dedup_precedence()]
    )


def get_planned_requests(plan: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the request rows that remain after deduplication."""
    return deduplicate_plan(_filter_dedup_candidates(plan, rules)).filter(
        rules.is_request()
    )


def get_planned_follow_ups(plan: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the recoded follow-up rows that have a case ID and plan date, including duplicates."""
    recoded = recode_plan(plan.dropna(subset=["case_id", "plan_date"]), rules)
    return recoded.filter(col("phase") == rules.follow_up_stage)


def match_plan_to_ledger(
    plan: DataFrame, ledger: DataFrame, ledger_day: date | None = None
) -> DataFrame:
    """Deduplicate the plan and set ``closed_case_id`` on rows that were closed as planned.

    Rows match the ledger on request, phase and date, regardless of assignee. If the ledger covers
    a single day, pass it as ``ledger_day`` so that plan rows for other days skip the join.
    """
    if ledger_day is not None:
        is_ledger_day = col("plan_date").eqNullSafe(ledger_day)
        other_days = deduplicate_plan(plan.filter(~is_ledger_day))
        return union_by_name(
            match_plan_to_ledger(plan.filter(is_ledger_day), ledger), other_days
        )
    closed_keys = ledger.selectExpr(
        *REQUEST_KEY, "stage AS phase", "closed_date AS plan_date"
    )
    flagged = with_match_flag(
        deduplicate_plan(plan), closed_keys, closed_keys.columns, "_closed"
    )
    closed_case_id = when(col("_closed"), col("case_id"))
    return flagged.withColumn("closed_case_id", closed_case_id).drop("_closed")


def plan_status(
    plan: DataFrame,
    ledger: DataFrame,
    ledger_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Match planned requests against the ledger and add a ``status`` of closed or not closed.

    A matched request with a negative case ID counts as closed but is labelled not closed.
    """
    requests = match_plan_to_ledger(
        _filter_dedup_candidates(plan, rules), ledger, ledger_day
    ).filter(rules.is_request())
    status = when(col("closed_case_id") >= 0, rules.closed_status).otherwise(
        rules.open_status
    )
    return requests.withColumn("status", status)


def archive_status(
    plan: DataFrame, archive: Archive, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the status of requests planned for days with a known outcome in the archive."""
    covered_plan = recode_plan(plan.filter(archive.has_outcome("plan_date")), rules)
    return plan_status(covered_plan, archive_closed_items(archive, rules), rules=rules)


def add_report_line_numbers(status: DataFrame) -> DataFrame:
    """Add ``line_no``, ordered by plan date, portfolio, deadline and source row order."""
    order_by = [
        asc_nulls_last(name)
        for name in ("plan_date", "portfolio", "due_date", "row_seq")
    ]
    return add_global_row_number(status, order_by, "line_no")


def portfolio_extracts(
    plan: DataFrame, ledger: DataFrame, day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the status of requests planned for ``day`` in portfolios that receive an extract."""
    status = plan_status(plan.filter(col("plan_date") == day), ledger, rules=rules)
    return status.filter(col("portfolio").isin(list(rules.extract_names)))


def _filter_dedup_candidates(plan: DataFrame, rules: Rules) -> DataFrame:
    """Keep requests and rows that can outrank them, to avoid shuffling lower phases."""
    return plan.filter(col("phase") >= rules.request_phase)
