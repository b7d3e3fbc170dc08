"""Daily job that builds the ledger, extracts and reports from two backlog exports and the plan.

Every output is fully overwritten, so an interrupted job can simply be rerun.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from casetally.functions.dates import yesterday
from casetally.functions.labels import JANUARY_ONLY
from casetally.operators import adherence, closures, work_plan
from casetally.operators.cases import REGISTRY_ENTRY_DATE, filter_registry_entries
from casetally.operators.rows import union_by_name
from casetally.rules import DEFAULT_RULES, Rules
from casetally.session import run_concurrently
from casetally.sources.ledger import Ledger
from casetally.sources.parquet import store, overwrite_tables
from casetally.sources.scratch import materialize
from casetally.sources.tables import read_tables

INPUTS = ("backlog_prev", "backlog_curr", "follow_ups", "work_plan", "case_registry")


@dataclass(frozen=True)
class ReportOptions:
    """Options that affect the reported figures. The defaults reproduce the existing reports.

    ``match_counts``: production adherence credits only days that met the plan exactly.
    ``by_year``: also group the monthly reports and the production total by year.
    ``month_names``: month labels, starting with January; unlabelled months use their number.
    ``use_history``: compare the plan with every stored ledger day, not just the plan day.
    ``fan_out``: count one closure per row that the later export has for a request in another phase.
    """

    match_counts: bool = True
    by_year: bool = False
    month_names: Sequence[str] = JANUARY_ONLY
    use_history: bool = False
    fan_out: bool = True


DEFAULT_OPTIONS = ReportOptions()


def run_daily(
    spark: SparkSession,
    inputs: str,
    output: str,
    day: date | None = None,
    registry_date: str = REGISTRY_ENTRY_DATE,
    options: ReportOptions = DEFAULT_OPTIONS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the job for ``day`` (default: yesterday) on the five tables in the ``inputs`` directory.

    Validates all inputs, then writes ``ledger``, ``extracts``, ``registry_entries`` and ``reports``
    under ``output``. Returns the union of the six stored reports.
    """
    day = day or yesterday()
    before, after, follow_ups, plan, registry = read_tables(spark, inputs, *INPUTS)
    entries = filter_registry_entries(registry, registry_date)
    plan = work_plan.normalize_plan(plan, day, rules)

    ledger = store_ledger(before, after, follow_ups, output, day, options, rules)
    extracts = work_plan.portfolio_extracts(plan, ledger, day, rules)
    reports, *_ = run_concurrently(
        spark,
        lambda: write_reports(plan, ledger, output, day, options, rules),
        lambda: write_extracts(extracts, output, rules),
        lambda: store(entries, output, "registry_entries"),
    )
    return union_reports(reports)


def store_ledger(
    before: DataFrame,
    after: DataFrame,
    follow_ups: DataFrame,
    output: str,
    day: date,
    options: ReportOptions = DEFAULT_OPTIONS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite one day of the ledger and return its stored rows."""
    find_closures = (
        closures.request_closures if options.fan_out else closures.request_closures_once
    )
    rows = closures.build_closure_ledger(
        find_closures(before, after, day, rules), follow_ups, day, rules
    )
    return Ledger(before.sparkSession, output).replace_day(rows, day)


def write_extracts(
    extracts: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite each portfolio's extract, even if the new one is empty, and return the stored rows."""
    extracts = materialize(extracts, "extracts")
    extracts_by_name = {
        name: extracts.filter(col("portfolio") == portfolio)
        for portfolio, name in rules.extract_names.items()
    }
    return union_by_name(
        extracts.limit(0),
        *overwrite_tables(extracts_by_name, f"{output}/extracts").values(),
    )


def write_reports(
    plan: DataFrame,
    ledger: DataFrame,
    output: str,
    day: date,
    options: ReportOptions = DEFAULT_OPTIONS,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Overwrite the six reports for a normalized plan and the ledger of ``day``; return them by name.

    Only the two daily reports read the plan. The others are rolled up from the stored daily reports.
    """

    def publish(**reports: DataFrame) -> dict[str, DataFrame]:
        formatted_reports = {
            name: adherence.sort_report_by_keys(
                adherence.with_adherence_text(report), options.month_names
            )
            for name, report in reports.items()
        }
        return overwrite_tables(formatted_reports, f"{output}/reports")

    if options.use_history:
        ledger = Ledger(plan.sparkSession, output).read()
    status = work_plan.plan_status(
        plan, ledger, None if options.use_history else day, rules
    )
    production = adherence.production_adherence(
        plan, ledger, rules, match_counts=options.match_counts
    )
    daily_reports = publish(
        plan_adherence_daily=adherence.plan_adherence(status),
        production_adherence_daily=production,
    )

    plan_daily, production_daily = daily_reports.values()
    roll_up_monthly = partial(
        adherence.monthly, by_year=options.by_year, month_names=options.month_names
    )
    roll_up_total = adherence.yearly if options.by_year else adherence.roll_up
    return daily_reports | publish(
        plan_adherence_monthly=roll_up_monthly(plan_daily),
        plan_adherence_yearly=adherence.yearly(plan_daily),
        production_adherence_monthly=roll_up_monthly(production_daily),
        production_adherence_total=roll_up_total(production_daily),
    )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports of any grain, labelling each row with its ``report`` name and ``period`` string."""
    report_dfs = []
    for name, report in reports.items():
        grain = [
            key for key in ("plan_date", "plan_year", "period") if key in report.columns
        ]
        period = concat_ws("-", *grain) if grain else lit("TOTAL")
        labelled = report.withColumns({"report": lit(name), "period": period})
        report_dfs.append(
            labelled.select(
                "report",
                *adherence.REPORT_KEYS,
                "period",
                "allocated",
                "closed",
                "adherence",
            )
        )
    return union_by_name(*report_dfs)
