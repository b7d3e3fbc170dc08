"""Tests for exported workbooks as a spreadsheet application would read them."""

import zipfile
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.functions import expr, lit, repeat

from casetally.jobs.workbooks import EXTRACT_COLUMNS, export_extracts, export_ledger
from casetally.operators.closures import follow_up_closures
from casetally.sources.intake import TypedIngestion
from casetally.sources.workbook_reader import (
    split_workbooks,
    read_sheets,
    workbook_files,
)
from casetally.sources.workbook_writer import part_number, write_workbooks
from casetally.sources.xlsx import next_column
from tests.support.frames import arrow_table, make_df, collect_tuples
from tests.support.sheets import read_cells, save_workbooks, build_workbook

DAY = date(2021, 1, 29)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "relatórios 100% #1")


def read_workbooks(output: str) -> dict[str, list[list]]:
    """Return the row values of each file in the workbooks directory, keyed by file name."""
    return {
        path.name: [
            list(row.values()) for row in read_cells(path.read_bytes()).values()
        ]
        for path in Path(output, "workbooks").iterdir()
    }


def test_ledger_export_writes_headers_and_typed_cells_and_omits_nulls(spark, output):
    ledger_df = make_df(
        spark,
        f"""case_id,team,entry_ts,stage,closed_date
        7,,2021-01-04 18:00:00.9,Solicitação,{DAY}
        {2**60},G1,,Follow Up,{DAY}""",
    )
    export_ledger(
        ledger_df.withColumn("extras", expr("map('Nr. & canal', team)")), output
    )
    path = Path(output, "workbooks", f"closures_{DAY}.xlsx")
    headers, request_row, follow_up_row = read_cells(path.read_bytes()).values()
    standard_headers = ["Pasta", "Grupo_Aloc", "Data Entrada", "Etapa", "DATA_BAIXA"]
    assert list(headers.values()) == [*standard_headers, "Nr. & canal"]
    assert request_row == {
        "A": 7,
        "C": Decimal("44200.75"),
        "D": "Solicitação",
        "E": 44225,
    }
    assert follow_up_row == {
        "A": str(2**60),
        "B": "G1",
        "D": "Follow Up",
        "E": 44225,
        "F": "G1",
    }
    sheet_xml = zipfile.ZipFile(path).read("xl/worksheets/sheet1.xml").decode()
    assert '<c r="C2" s="2">' in sheet_xml and '<c r="E2" s="1">' in sheet_xml


def test_ledger_export_splits_at_row_limit_and_rerun_clears_stale_rows(spark, output):
    ledger_df = make_df(
        spark, "stage,closed_date\nother,2021-01-28" + f"\nsame,{DAY}" * 7
    )
    export_ledger(ledger_df, output, rows_per_sheet=3)
    file_names = [f"closures_{DAY}{part}.xlsx" for part in ("", ".part2", ".part3")]
    assert [len(read_workbooks(output)[name]) - 1 for name in file_names] == [3, 3, 1]

    export_ledger(ledger_df.limit(0), output, days=[DAY], rows_per_sheet=3)
    headers = ["Etapa", "DATA_BAIXA"]
    empty_workbooks = {name: [headers] for name in file_names}
    assert read_workbooks(output) == {
        "closures_2021-01-28.xlsx": [headers, ["other", 44224]],
        **empty_workbooks,
    }


def test_ledger_export_is_byte_identical_on_rerun(spark, output):
    ledger_df = make_df(
        spark, f"case_id,stage,closed_date\n2,a,{DAY}\n1,a,{DAY}\n3,b,{DAY}"
    )
    contents = set()
    for df in (ledger_df, ledger_df.orderBy("case_id")):
        export_ledger(df, output)
        contents.add(Path(output, "workbooks", f"closures_{DAY}.xlsx").read_bytes())
    assert len(contents) == 1


def test_extracts_are_sorted_across_parts_and_keep_headers_when_empty(spark, output):
    due_dates = [
        None,
        date(2021, 2, 3),
        date(2021, 2, 1),
        date(2021, 2, 3),
        date(2021, 2, 2),
    ]
    rows = (
        {
            "row_seq": index,
            "case_id": index,
            "portfolio": "PLANOS ECONOMICOS",
            "due_date": due_date,
        }
        for index, due_date in enumerate(due_dates)
    )
    extracts_df = spark.createDataFrame(
        arrow_table(rows, ["row_seq", *EXTRACT_COLUMNS])
    )
    paths = export_extracts(extracts_df, output, rows_per_sheet=2)

    result_df = read_sheets(workbook_files(spark, *paths), {"case_id": "Pasta"})
    row_positions = collect_tuples(
        result_df.select(part_number("file_name").alias("part"), "sheet_row", "case_id")
    )
    assert row_positions == [(1, 2, 2), (1, 3, 4), (2, 2, 1), (2, 3, 3), (3, 2, 0)]
    (headers,) = read_workbooks(output)["prestacao_de_contas.xlsx"]
    assert len(headers) == len(EXTRACT_COLUMNS)


def test_extracts_preserve_fractional_seconds_and_reject_oversized_text(spark, output):
    timestamps = [
        datetime(1899, 12, 30, 0, 0, 0, 1),
        datetime(2021, 1, 4, 23, 59, 59, 999_999),
    ]
    rows = ({"portfolio": "PLANOS ECONOMICOS", "entry_ts": ts} for ts in timestamps)
    extracts_df = make_df(spark, arrow_table(rows, ["row_seq", *EXTRACT_COLUMNS]))
    files_df = workbook_files(spark, *export_extracts(extracts_df, output))
    result_df = read_sheets(files_df, {"entry_ts": "Data Entrada"}, fractions=True)
    assert collect_tuples(result_df, "entry_ts") == list(zip(timestamps))
    with pytest.raises(SparkRuntimeException, match="Cell F2 exceeds 32767 characters"):
        export_extracts(
            extracts_df.withColumn("team", repeat(lit("x"), 32_768)), output
        )


def test_extra_follow_up_columns_keep_their_types(spark, tmp_path, output):
    content = build_workbook(
        [["Pasta", "Feito", "Horas", "Nota"], [7, (44225.5, 1), 1.5, "44225"]]
    )
    ingestion = TypedIngestion(
        workbook_files(spark, save_workbooks(tmp_path / "in", {"follow_ups": content}))
    )
    export_ledger(follow_up_closures(ingestion.table("follow_ups"), DAY), output)
    path = Path(output, "workbooks", f"closures_{DAY}.xlsx")
    assert read_workbooks(output)[path.name][1][-3:] == [
        Decimal("44225.5"),
        Decimal("1.5"),
        "44225",
    ]
    sheet_xml = zipfile.ZipFile(path).read("xl/worksheets/sheet1.xml").decode()
    assert 's="2"><v>44225.5<' in sheet_xml and 's="0"><v>1.5<' in sheet_xml


@pytest.mark.parametrize("size", [5, 300, 10_000])
def test_split_workbooks_emits_each_row_once_for_any_chunk_size(spark, output, size):
    teams = ["</row>", "ação 🙂", None, "</sheetData></worksheet>", " G1 "]
    df = spark.createDataFrame(list(enumerate(teams, 1)), "line bigint, team string")
    headers = {"team": "Grupo"}
    options = {"always": ["b"], "numbered": True, "rows_per_sheet": 3}
    paths = write_workbooks(df, output, lit("a"), headers, ["line"], **options)
    result_df = read_sheets(
        split_workbooks(workbook_files(spark, *paths), size), headers
    )
    assert collect_tuples(
        result_df.select(part_number("file_name").alias("part"), "sheet_row", "team")
    ) == [
        (index // 3 + 1, index % 3 + 2, team)
        for index, team in enumerate(teams)
        if team
    ]


def test_split_workbooks_rejects_external_workbook(spark, tmp_path):
    input_path = save_workbooks(
        tmp_path / "in", {"follow_ups": build_workbook([["Grupo"], ["G1"]])}
    )
    with pytest.raises(PythonException, match="that this library wrote"):
        split_workbooks(workbook_files(spark, input_path)).collect()


def test_rejects_rows_per_sheet_above_xlsx_limit(spark, output):
    with pytest.raises(ValueError, match="No sheet holds"):
        export_ledger(make_df(spark, "stage,closed_date"), output, rows_per_sheet=2**20)


def test_column_letters_carry_over():
    assert [next_column(letters) for letters in ("", "Z", "AZ", "ZZ")] == [
        "A",
        "AA",
        "BA",
        "AAA",
    ]
