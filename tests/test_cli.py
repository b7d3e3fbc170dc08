from datetime import date

import pyarrow.parquet as pq
import pytest

from casetally.cli import main
from casetally.streaming.follow_ups import ProductionProgressStream
from tests.support.example import DAY, TABLES
from tests.support.frames import collect_csv_lines, parse_csv
from tests.support.messy import write_tables


@pytest.fixture
def inputs(tmp_path) -> str:
    return write_tables(
        tmp_path / "in", {name: parse_csv(text) for name, text in TABLES.items()}
    )


def test_daily_command_writes_reports(spark, inputs, output):
    main(
        [
            "daily",
            "--input",
            inputs,
            "--output",
            output,
            "--day",
            str(DAY),
            "--true-ratio",
        ]
    )
    total_df = spark.read.parquet(f"{output}/reports/production_adherence_total")
    assert "PRESTAÇÃO DE CONTAS,37.5%" in collect_csv_lines(
        total_df, "portfolio", "adherence"
    )


def test_stream_command_requires_plan_and_writes_progress(
    spark, inputs, tmp_path, output
):
    (tmp_path / "follow_up_history").mkdir()
    follow_ups = parse_csv(f"case_id,portfolio,file_day\n20,Grandes Causas,{DAY}")
    pq.write_table(follow_ups, tmp_path / "follow_up_history" / "list.parquet")
    command = [
        "stream",
        "production-progress",
        "--input",
        str(tmp_path),
        "--output",
        output,
    ]
    with pytest.raises(SystemExit, match="needs --plan"):
        main(command)

    plan_path = f"{inputs}/work_plan.parquet"
    main([*command, "--plan", plan_path])
    progress_df = ProductionProgressStream(
        spark, output, spark.read.parquet(plan_path)
    ).read()
    assert collect_csv_lines(progress_df) == [f"Acorp e Grandes Causas,{DAY},1,1,100.0"]


def test_query_command_writes_result(spark, inputs, output):
    main(
        [
            "query",
            "planned_volume",
            "--input",
            inputs,
            "--output",
            output,
            "--day",
            "2020-06-30",
        ]
    )
    result_df = spark.read.parquet(f"{output}/results/planned_volume")
    assert collect_csv_lines(result_df) == [
        "PRESTAÇÃO DE CONTAS,Solicitação,2020-01-15,1"
    ]
