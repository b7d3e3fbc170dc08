"""Plan-versus-actual jobs for a case backlog."""

import argparse
import configparser
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from casetally.functions.labels import JANUARY_ONLY, MONTH_NAMES
from casetally.jobs import backfill, consolidation, daily, registry, workbooks
from casetally.operators.cases import REGISTRY_ENTRY_DATE
from casetally.plans.catalog import QUERIES
from casetally.session import session_builder
from casetally.sources.headers import INPUT_HEADERS
from casetally.sources.intake import READ_COLUMNS
from casetally.sources.jdbc import Database
from casetally.sources.parquet import store
from casetally.sources.scratch import scratch_scope
from casetally.sources.tables import validate_schema, read_table, read_tables
from casetally.sources.workbook_reader import read_folder_deliveries
from casetally.streaming import exports, follow_ups, once
from casetally.streaming.work_plan import PlanUpsertStream
from casetally.streaming.workbooks import WorkbookLandingStream

STREAMS = {
    "closure-ledger": exports.ClosureLedgerStream,
    "plan-adherence": exports.TeamAdherenceStream,
    "overdue-alerts": once.OverdueAlertStream,
    "follow-up-dedup": once.FollowUpDedupStream,
    "follow-up-hourly": follow_ups.HourlyCountStream,
    "production-progress": follow_ups.ProductionProgressStream,
    "plan-follow-up-match": follow_ups.FollowUpMatchStream,
    "plan-upsert": PlanUpsertStream,
    "workbook-landing": WorkbookLandingStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    with scratch_scope(spark):
        args.run(spark, args)


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a day's ledger, extracts and reports from Parquet tables."""
    daily.run_daily(
        spark,
        args.input,
        args.output,
        args.day,
        args.registry_date,
        _build_report_options(args),
    )


def _run_workbooks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily job from the files <office>/<kind>.xlsx and write workbooks."""
    deliveries = _load_deliveries(spark, args)
    workbooks.run_daily_from_workbooks(
        deliveries, args.output, args.day, _build_report_options(args)
    )
    quarantine = spark.read.parquet(f"{args.output}/quarantine")
    file_count, row_count = quarantine.selectExpr(
        "count_if(sheet_row IS NULL)", "count(sheet_row)"
    ).first()
    print(f"Quarantined {file_count} files and {row_count} rows")
    readiness = spark.read.parquet(f"{args.output}/readiness")
    if at_risk := readiness.selectExpr("sum(requests_at_risk)").first()[0]:
        print(f"Warning: {at_risk} requests count as closed for want of a later export")


def _run_consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the files <office>/<kind>.xlsx into one workbook per kind."""
    consolidation.consolidate(_load_deliveries(spark, args), args.output)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the ledger's unfinished days from the archive."""
    archive = read_tables(spark, args.input, "backlog_history", "follow_up_history")
    days = backfill.backfill_ledger(
        *archive, args.output, args.first_day, args.last_day
    )
    print(f"Wrote {len(days)} days")


def _run_import_registry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the case registry from the database whose JDBC URL is the input."""
    config = configparser.ConfigParser(interpolation=None, default_section="connection")
    config.optionxform = str
    if args.properties:
        config.read_string(args.properties.read_text())
    database = Database(args.input, config.defaults(), args.connections)
    source_args = (args.table, args.split_column, args.entry_date, args.entry_column)
    registry.import_registry(spark, database, args.output, *source_args)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the files that have arrived in <input>/<table> since the last run."""
    stream_class = STREAMS[args.job]
    static_tables = {}
    if "plan" in inspect.signature(stream_class).parameters:
        if not args.plan:
            raise SystemExit(f"{args.job} needs --plan")
        static_tables["plan"] = validate_schema(
            spark.read.parquet(args.plan), "work_plan"
        )
    stream_class(spark, args.output, **static_tables).catch_up(args.input)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the result of a ready-made query as <output>/results/<name>."""
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    dates = {name: date.fromisoformat(value) for name, value in args.date}
    date_params = [
        name for name, param in query_params.items() if param.annotation == date | None
    ]
    if not dates.keys() <= set(date_params):
        raise SystemExit(
            f"The dates that {args.name} takes are: {', '.join(date_params) or 'none'}"
        )
    provided_args = {"day": args.day, "output": args.output, **dates}
    query_kwargs = {
        name: value for name, value in provided_args.items() if name in query_params
    }
    store(
        query(spark, args.input, **query_kwargs), f"{args.output}/results", args.name
    ).show()


def _load_deliveries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.from_table:
        deliveries = read_table(spark, args.input, "workbook_files")
    else:
        deliveries = read_folder_deliveries(spark, args.input)
    return (
        deliveries.replace(dict(args.kind), subset=["kind"])
        if args.kind
        else deliveries
    )


def _build_report_options(args: argparse.Namespace) -> daily.ReportOptions:
    return daily.ReportOptions(
        match_counts=not args.true_ratio,
        by_year=args.by_year,
        month_names=MONTH_NAMES if args.name_months else JANUARY_ONLY,
        use_history=args.use_history,
        fan_out=not args.close_once,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.add_argument("--input", required=True)
        command_parser.add_argument("--output", required=True)
        command_parser.set_defaults(run=handler)
        return command_parser

    daily_parser = add_command("daily", _run_daily)
    workbooks_parser = add_command("workbooks", _run_workbooks)
    daily_parser.add_argument(
        "--registry-date", default=REGISTRY_ENTRY_DATE, help="dd/MM/yyyy"
    )
    for subparser in (workbooks_parser, add_command("consolidate", _run_consolidate)):
        subparser.add_argument(
            "--from-table",
            action="store_true",
            help="read <input>/workbook_files.parquet instead",
        )
        subparser.add_argument(
            "--kind",
            nargs=2,
            action="append",
            metavar=("NAME", "KIND"),
            help=f"read the files NAME.xlsx as one of: {', '.join(READ_COLUMNS)}",
        )
    report_flags = {
        "--true-ratio": "credit days over and under their planned volume too",
        "--by-year": "keep years apart in monthly reports and totals",
        "--name-months": "name all twelve months",
        "--use-history": "compare the plan with all stored ledger days",
        "--close-once": "ignore repeated keys in the later export",
    }
    for subparser in (daily_parser, workbooks_parser):
        subparser.add_argument(
            "--day", type=date.fromisoformat, help="the plan day; default: yesterday"
        )
        for flag, help_text in report_flags.items():
            subparser.add_argument(flag, action="store_true", help=help_text)

    backfill_parser = add_command("backfill", _run_backfill)
    backfill_parser.add_argument(
        "--first-day", type=date.fromisoformat, default=date.min
    )
    backfill_parser.add_argument(
        "--last-day", type=date.fromisoformat, default=date.max
    )

    import_parser = add_command("import-registry", _run_import_registry)
    import_parser.add_argument("--table", default=registry.REGISTRY_TABLE)
    import_parser.add_argument(
        "--split-column", default="registry_id", help="an integer column"
    )
    import_parser.add_argument(
        "--entry-date", help="dd/MM/yyyy; copy only that midnight's entries"
    )
    import_parser.add_argument("--entry-column", default=INPUT_HEADERS["entry_ts"])
    import_parser.add_argument("--connections", type=int, default=8)
    import_parser.add_argument(
        "--properties", type=Path, help="INI file with a [connection] section"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--plan", help="the work plan table, for jobs that compare with it"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--day", type=date.fromisoformat, help="the plan day; default: yesterday"
    )
    query_parser.add_argument(
        "--date",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "DATE"),
        help="another date that the query takes, such as the start of a forecast",
    )
    return parser
