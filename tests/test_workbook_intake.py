"""Tests for workbook ingestion against a sequential reference reader."""

from datetime import datetime
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from casetally.jobs.workbooks import ingest_deliveries
from casetally.plans import streams, workbooks
from casetally.sources.intake import FileValidator, TypedIngestion
from casetally.sources.tables import TABLE_SCHEMAS, read_table
from casetally.sources.workbook_reader import read_sheets, sheet_records
from tests.support.frames import (
    arrow_table,
    collect_csv_lines,
    sort_rows,
    records,
    collect_tuples,
)
from tests.support.sheets import build_xlsx_package, build_workbook


@pytest.fixture(scope="module", params=["sample_tables", "messy_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def select_columns(rows, columns) -> list[tuple]:
    return sort_rows(tuple(row.get(name) for name in columns) for row in rows)


def create_workbook_files_df(spark, *contents: bytes, kind: str = "follow_ups"):
    rows = (
        {
            "file_id": file_id,
            "file_name": f"{file_id}.xlsx",
            "kind": kind,
            "file_bytes": content,
        }
        for file_id, content in enumerate(contents)
    )
    return spark.createDataFrame(
        arrow_table(rows, TABLE_SCHEMAS["workbook_files"].required)
    )


def test_rows_with_error_cells_for_ids_or_dates_are_quarantined(spark):
    # The formula errors are synthetic test data.
    content = build_workbook([["Pasta", "Data Entrada"], ["#REF!"], [1, "#N/A"]])
    ingestion = TypedIngestion(create_workbook_files_df(spark, content))
    assert (
        collect_csv_lines(ingestion.files(), "data_rows") == ["2"]
        and ingestion.rows().isEmpty()
    )
    assert collect_csv_lines(ingestion.quarantine(), "sheet_row", "reason") == [
        "2,unreadable cells: Pasta",
        "3,unreadable cells: Data Entrada",
    ]


def test_python_parser_omits_unselected_cells_and_valid_file_bytes(spark):
    invalid_content = build_workbook([["Anotação"], ["long text"]])
    files_df = create_workbook_files_df(
        spark,
        build_workbook([["Pasta", "Anotação"], [7, "long text"]]),
        invalid_content,
    )
    parsed_rows = records(sheet_records(files_df, lit(["Pasta"]), lit(["Pasta"])))
    assert [row["cells"] for row in parsed_rows if row["sheet_row"]] == [
        [("Pasta", "7")]
    ]
    assert [row["file_bytes"] for row in parsed_rows if row["file_bytes"]] == [
        invalid_content
    ]
    assert collect_csv_lines(
        FileValidator(files_df).records, "sheet_row", "data_rows"
    ) == [",1", ",1"]


def test_parses_uncommon_cell_encodings(spark):
    shared_strings = (
        "<si><r><t>Pas</t></r><r><t>ta</t></r><rPh><t>reading aid</t></rPh></si>"
        "<si><t>Data Entrada</t></si><si><t>Canal</t></si><si><t>one_x000D_two</t></si>"
    )
    headers = "".join(f'<c t="s"><v>{index}</v></c>' for index in (0, 1, 2, 2))
    cells = '<c t="str"><f>6*7</f><v>42</v></c><c><v>1.5</v></c><c t="b"><v>1</v></c>'
    sheet_xml = f'<row>{headers}</row><row>{cells}<c t="s"><v>3</v></c></row>'
    content = build_xlsx_package(
        sheet_xml, shared_strings, '<workbookPr date1904="1"/>'
    )
    (row,) = records(TypedIngestion(create_workbook_files_df(spark, content)).rows())
    assert (row["sheet_row"], row["case_id"], row["entry_ts"]) == (
        2,
        42,
        datetime(1904, 1, 2, 12),
    )
    assert row["extras"] == [("Canal", "TRUE"), ("Canal.1", "one\rtwo")]


def test_file_corrupted_near_end_yields_no_rows(spark):
    valid_content = build_workbook(
        [["Pasta"], *([case_id] for case_id in range(25_000))]
    )
    # Simulate corruption by changing one digit; only the checksum at the end of the sheet detects it.
    ingestion = TypedIngestion(
        create_workbook_files_df(
            spark,
            valid_content,
            valid_content.replace(b"<v>24999</v>", b"<v>24990</v>"),
        )
    )
    assert collect_csv_lines(ingestion.files(), "status", "data_rows") == [
        "accepted,25000",
        "unreadable,",
    ]
    assert collect_tuples(ingestion.rows().groupBy("file_id").sum("case_id")) == [
        (0, sum(range(25_000)))
    ]


def test_headers_must_be_in_the_first_row(spark):
    ingestion = TypedIngestion(
        create_workbook_files_df(
            spark, build_workbook([[None], ["Pasta"], [5]]), build_workbook([])
        )
    )
    assert collect_csv_lines(ingestion.files(), "status", "data_rows") == [
        "accepted,0",
        "accepted,2",
    ]
    assert collect_csv_lines(ingestion.rows(), "sheet_row", "case_id", "extras") == [
        "2,,[]",
        "3,,[]",
    ]


# The invalid files are synthetic test data.
@pytest.mark.parametrize(
    ("content", "message"),
    [
        (b"Pasta;Fase", "BadZipFile"),
        (build_workbook([["Fase"]]), "missing Pasta"),
        (build_workbook([["Pasta"], ["s/n"]]), "unreadable Pasta"),
    ],
    ids=["damaged", "no header", "bad cell"],
)
def test_strict_read_error_includes_file_name_and_reason(spark, content, message):
    with pytest.raises(SparkRuntimeException, match=f"0.xlsx: {message}"):
        read_sheets(
            create_workbook_files_df(spark, content), {"case_id": "Pasta"}
        ).collect()
