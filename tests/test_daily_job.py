"""Tests for the daily job on a small example dataset."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from casetally import Rules
from casetally.functions.labels import MONTH_NAMES
from casetally.jobs import daily
from casetally.sources.ledger import Ledger
from casetally.sources.tables import SchemaError
from tests.support.example import DAY, TABLES
from tests.support.frames import (
    expected_lines,
    list_parquet_files,
    make_df,
    collect_csv_lines,
    parse_csv,
    records,
    run_sql,
)
from tests.support.messy import write_tables


def write_input_tables(input_dir: Path, **overrides) -> str:
    return write_tables(
        input_dir, {name: parse_csv(text) for name, text in TABLES.items()} | overrides
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("daily")
    daily.run_daily(
        spark, write_input_tables(base_dir / "in"), str(base_dir / "out"), DAY
    )
    return str(base_dir / "out")


def read_report(spark, output: str, name: str) -> list[str]:
    return collect_csv_lines(
        spark.read.parquet(f"{output}/reports/{name}").drop("adherence_pct")
    )


def test_ledger_contains_removed_and_transitioned_requests_and_all_follow_ups(
    spark, finished
):
    ledger_df = Ledger(spark, finished).read_all_columns()
    assert collect_csv_lines(
        ledger_df, "case_id", "portfolio", "team", "stage", "note"
    ) == expected_lines(
        """
        1,PRESTAÇÃO DE CONTAS,G1,Solicitação,
        2,PRESTAÇÃO DE CONTAS,G1,Solicitação,
        5,PLANOS ECONOMICOS,G1,Solicitação,
        6,ASSUNTOS CORPORATIVOS,G1,Solicitação,
        6,ASSUNTOS CORPORATIVOS,G1,Solicitação,
        -8,PLANOS ECONOMICOS,G1,Solicitação,
        9,PRESTAÇÃO DE CONTAS,G1,Solicitação,
        20,Grandes Causas,G2,Follow Up,extra column
    """
    )


def test_extracts_set_status_and_never_mark_negative_ids_closed(spark, finished):
    def read_extract(name: str) -> list[str]:
        df = spark.read.parquet(f"{finished}/extracts/{name}")
        return collect_csv_lines(df, "row_seq", "closed_case_id", "status")

    assert read_extract("prestacao_de_contas") == [
        "2,1,Baixado",
        "4,2,Baixado",
        "5,,nao baixado",
    ]
    assert read_extract("planos_economicos") == [
        "6,,nao baixado",
        "7,5,Baixado",
        "8,-8,nao baixado",
    ]


def test_registry_entries_match_only_midnight_timestamps(spark, finished):
    assert collect_csv_lines(
        spark.read.parquet(f"{finished}/registry_entries"), "registry_id"
    ) == ["1"]


def test_plan_adherence_counts_deduplicated_requests(spark, finished):
    assert read_report(spark, finished, "plan_adherence_daily") == expected_lines("""
        Acorp e Grandes Causas,Solicitação,2021-01-29,2,2,100.0%
        PLANOS ECONOMICOS,Solicitação,2020-12-10,0,0,nan%
        PLANOS ECONOMICOS,Solicitação,2021-01-29,3,2,66.66666666666666%
        PRESTAÇÃO DE CONTAS,Solicitação,2020-01-15,1,0,0.0%
        PRESTAÇÃO DE CONTAS,Solicitação,2020-12-10,1,0,0.0%
        PRESTAÇÃO DE CONTAS,Solicitação,2021-01-28,1,0,0.0%
        PRESTAÇÃO DE CONTAS,Solicitação,2021-01-29,3,2,66.66666666666666%
    """)
    assert read_report(spark, finished, "plan_adherence_yearly") == expected_lines("""
        Acorp e Grandes Causas,Solicitação,2021,2,2,100.0%
        PLANOS ECONOMICOS,Solicitação,2020,0,0,nan%
        PLANOS ECONOMICOS,Solicitação,2021,3,2,66.66666666666666%
        PRESTAÇÃO DE CONTAS,Solicitação,2020,2,0,0.0%
        PRESTAÇÃO DE CONTAS,Solicitação,2021,4,2,50.0%
    """)
    assert read_report(spark, finished, "plan_adherence_monthly") == expected_lines("""
        Acorp e Grandes Causas,Solicitação,JAN,2,2,100.0%
        PLANOS ECONOMICOS,Solicitação,JAN,3,2,66.66666666666666%
        PLANOS ECONOMICOS,Solicitação,12,0,0,nan%
        PRESTAÇÃO DE CONTAS,Solicitação,JAN,5,2,40.0%
        PRESTAÇÃO DE CONTAS,Solicitação,12,1,0,0.0%
    """)


def test_production_adherence_credits_only_days_where_closed_equals_planned(
    spark, finished
):
    assert read_report(spark, finished, "production_adherence_daily") == expected_lines(
        """
        Acorp e Grandes Causas,Follow Up,2021-01-29,1,1,100.0%
        Acorp e Grandes Causas,Solicitação,2021-01-29,2,2,100.0%
        PLANOS ECONOMICOS,Solicitação,2020-12-10,0,,nan%
        PLANOS ECONOMICOS,Solicitação,2021-01-29,4,,nan%
        PLANOS ECONOMICOS,Triagem,2021-01-29,1,,nan%
        PRESTAÇÃO DE CONTAS,Solicitação,2020-01-15,1,,nan%
        PRESTAÇÃO DE CONTAS,Solicitação,2020-12-10,1,,nan%
        PRESTAÇÃO DE CONTAS,Solicitação,2021-01-28,1,,nan%
        PRESTAÇÃO DE CONTAS,Solicitação,2021-01-29,5,,nan%
    """
    )
    assert read_report(spark, finished, "production_adherence_total") == expected_lines(
        """
        Acorp e Grandes Causas,Follow Up,1,1,100.0%
        Acorp e Grandes Causas,Solicitação,2,2,100.0%
        PLANOS ECONOMICOS,Solicitação,4,0,0.0%
        PLANOS ECONOMICOS,Triagem,1,0,0.0%
        PRESTAÇÃO DE CONTAS,Solicitação,8,0,0.0%
    """
    )
    assert read_report(
        spark, finished, "production_adherence_monthly"
    ) == expected_lines(
        """
        Acorp e Grandes Causas,Follow Up,JAN,1,1,100.0%
        Acorp e Grandes Causas,Solicitação,JAN,2,2,100.0%
        PLANOS ECONOMICOS,Solicitação,JAN,4,0,0.0%
        PLANOS ECONOMICOS,Solicitação,12,0,0,nan%
        PLANOS ECONOMICOS,Triagem,JAN,1,0,0.0%
        PRESTAÇÃO DE CONTAS,Solicitação,JAN,7,0,0.0%
        PRESTAÇÃO DE CONTAS,Solicitação,12,1,0,0.0%
    """
    )


def test_written_reports_sort_months_numerically(finished):
    parquet_glob = f"{finished}/reports/plan_adherence_monthly/*.parquet"
    periods = run_sql(finished, f"SELECT period FROM '{parquet_glob}'")[
        "period"
    ].to_pylist()
    assert periods == ["JAN", "JAN", "12", "JAN", "12"]


def test_report_options_correct_adherence_metrics(spark, tmp_path, output):
    prior_closures_df = make_df(
        spark, "case_id,entry_ts,portfolio,stage\n2,2021-01-04,X,Solicitação"
    )
    Ledger(spark, output).replace_day(prior_closures_df, DAY - timedelta(1))
    options = daily.ReportOptions(
        match_counts=False,
        by_year=True,
        month_names=MONTH_NAMES,
        use_history=True,
        fan_out=False,
    )
    reports = collect_csv_lines(
        daily.run_daily(
            spark, write_input_tables(tmp_path), output, DAY, options=options
        )
    )
    assert set(reports) >= set(expected_lines("""
        plan_adherence_daily,PRESTAÇÃO DE CONTAS,Solicitação,2021-01-28,1,1,100.0%
        plan_adherence_monthly,PRESTAÇÃO DE CONTAS,Solicitação,2020-DEZ,1,0,0.0%
        plan_adherence_monthly,PRESTAÇÃO DE CONTAS,Solicitação,2021-JAN,4,3,75.0%
        production_adherence_daily,Acorp e Grandes Causas,Solicitação,2021-01-29,2,1,50.0%
        production_adherence_daily,PRESTAÇÃO DE CONTAS,Solicitação,2021-01-29,5,3,60.0%
        production_adherence_total,PLANOS ECONOMICOS,Solicitação,2021,4,2,50.0%
    """))


def test_custom_rules_override_default_labels(spark, tmp_path, output):
    tables = {
        name: parse_csv(text.replace("Solicitação", "Request"))
        for name, text in TABLES.items()
    }
    rules = Rules(
        request_phase="Request",
        closed_status="done",
        portfolio_aliases={},
        extract_names={"Grandes Causas": "large"},
    )
    daily.run_daily(
        spark, write_input_tables(tmp_path, **tables), output, DAY, rules=rules
    )
    assert collect_csv_lines(
        spark.read.parquet(f"{output}/extracts/large"), "row_seq", "status"
    ) == ["10,done"]


def test_rerun_after_partial_failure_matches_clean_run(
    spark, finished, tmp_path, output, monkeypatch
):
    prior_partition = f"{output}/ledger/closed_date={DAY - timedelta(1)}"
    Ledger(spark, output).replace_day(make_df(spark, "case_id\n77"), DAY - timedelta(1))
    original_files = list_parquet_files(prior_partition)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily.adherence, "yearly", lambda _: 1 / 0)
        daily.run_daily(spark, write_input_tables(tmp_path), output, DAY)
    daily.run_daily(spark, write_input_tables(tmp_path), output, DAY)

    assert list_parquet_files(prior_partition) == original_files
    for table in {Path(name).parent for name in list_parquet_files(finished)}:
        actual_df, expected_df = (
            spark.read.parquet(f"{root}/{table}") for root in (output, finished)
        )
        assert collect_csv_lines(actual_df) == collect_csv_lines(expected_df)


def test_empty_extract_overwrites_previous_output(spark, output):
    df = make_df(spark, "row_seq,portfolio\n1,PLANOS ECONOMICOS\n2,PRESTAÇÃO DE CONTAS")
    daily.write_extracts(df, output)
    assert collect_csv_lines(
        daily.write_extracts(df.filter("row_seq = 2"), output), "row_seq"
    ) == ["2"]
    assert records(spark.read.parquet(f"{output}/extracts/planos_economicos")) == []


def test_follow_ups_have_no_required_columns(spark, output):
    before_df, after_df = (
        make_df(spark, TABLES[name]) for name in ("backlog_prev", "backlog_curr")
    )
    follow_ups_df = make_df(spark, "stage,Nr. do contato\nignored,5")
    ledger_df = daily.store_ledger(before_df, after_df, follow_ups_df, output, DAY)
    added_df = ledger_df.filter(col("stage") == "Follow Up")
    assert collect_csv_lines(added_df, "case_id", "closed_date", "Nr. do contato") == [
        ",2021-01-29,5"
    ]


def test_plan_day_defaults_to_yesterday(spark, tmp_path, output, monkeypatch):
    def raise_with_day(before, after, follow_ups, output, day, *args):
        raise InterruptedError(day)

    monkeypatch.setattr(daily, "store_ledger", raise_with_day)
    with pytest.raises(InterruptedError, match=str(date.today() - timedelta(1))):
        daily.run_daily(spark, write_input_tables(tmp_path), output)


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("backlog_curr", "filing_no"),
        ("work_plan", "plan_date"),
        ("case_registry", "entry_ts"),
    ],
)
def test_missing_column_raises_schema_error_before_any_write(
    spark, tmp_path, output, table, column
):
    input_dir = write_input_tables(
        tmp_path, **{table: parse_csv(TABLES[table]).drop_columns(column)}
    )
    with pytest.raises(SchemaError, match=f"{table}: column {column} is missing"):
        daily.run_daily(spark, input_dir, output, DAY)
    assert not Path(output).exists()


def test_column_type_mismatch_raises_schema_error(spark, tmp_path, output):
    follow_ups = parse_csv("note\n20").rename_columns(["case_id"])
    with pytest.raises(
        SchemaError, match="follow_ups: column case_id is string, not bigint"
    ):
        daily.run_daily(
            spark, write_input_tables(tmp_path, follow_ups=follow_ups), output, DAY
        )
