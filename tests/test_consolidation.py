from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from casetally.cli import main
from casetally.jobs.consolidation import consolidate
from casetally.plans.workbooks import workbook_consolidation
from casetally.sources.workbook_reader import read_folder_deliveries, sheet_records
from tests.support.frames import get_executed_plan, records, collect_tuples
from tests.support.sheets import (
    build_xlsx_package,
    read_cells,
    save_workbooks,
    build_workbook,
)


def test_preserves_types_across_column_orders_date_systems_and_parts(
    spark, tmp_path, output
):
    header = '<row><c t="str"><v>Dia</v></c></row>'
    workbooks = {
        "a/notas 1.0": build_workbook(
            [
                ["Dia", "Prazo", None, "Dia"],
                [(2.5, 2), (3, 3), 8, 9],
                [None, None, None, 1],
            ]
        ),
        "b/notas 1.0": build_workbook([["Prazo", "Dia"], ["3", "01/01/1900"]]),
        "c/notas 1.0": build_xlsx_package(
            f'{header}<row><c s="1"><v>1</v></c></row>',
            "",
            '<workbookPr date1904="1"/>',
        ),
        # Synthetic corrupt file.
        "d/notas 1.0": b"Dia;Prazo",
    }
    merged_df = consolidate(
        read_folder_deliveries(spark, save_workbooks(tmp_path / "in", workbooks)),
        output,
        2,
    )
    assert [row[3:] for row in collect_tuples(merged_df)] == [
        (2, [("Dia", datetime(1900, 1, 1, 12))], [("Prazo", 3.0)], []),
        (2, [], [], [("Dia", "01/01/1900"), ("Prazo", "3")]),
        (2, [("Dia", datetime(1904, 1, 2))], [], []),
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert collect_tuples(quarantine_df, "file_name") == [("d/notas 1.0.xlsx",)]


def test_large_workbook_is_split_across_tasks(spark, tmp_path, output, monkeypatch):
    spy = Mock(wraps=sheet_records)
    monkeypatch.setattr("casetally.jobs.consolidation.sheet_records", spy)
    case_ids, note = range(1, 6_001), "nota " * 200
    workbooks = {
        "follow_ups": build_workbook(
            [["Pasta", "Nota"], *([case_id, note] for case_id in case_ids)]
        )
    }
    merged_df = consolidate(
        read_folder_deliveries(spark, save_workbooks(tmp_path / "in", workbooks)),
        output,
    )
    partition_counts_df = (
        sheet_records(*spy.call_args.args).groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in records(partition_counts_df)) < len(case_ids)
    assert "Broadcast" not in get_executed_plan(merged_df)

    actual = records(merged_df)
    assert sorted((row["line_no"], row["numbers"], row["texts"]) for row in actual) == [
        (case_id, [("Pasta", case_id)], [("Nota", note)]) for case_id in case_ids
    ]
    sheet = read_cells(Path(output, "consolidated", "follow_ups.xlsx").read_bytes())
    assert [(row_number, row["A"]) for row_number, row in sheet.items()] == list(
        enumerate(["Pasta", *case_ids], 1)
    )


def test_rerun_overwrites_workbooks(spark, tmp_path, output):
    for run, (kind, expected_row_count) in enumerate([("follow_ups", 2), ("other", 1)]):
        input_dir = save_workbooks(
            tmp_path / f"in{run}", {kind: build_workbook([["Pasta"], [1]])}
        )
        main(["consolidate", "--input", input_dir, "--output", output])
        assert (
            len(
                read_cells(Path(output, "consolidated", "follow_ups.xlsx").read_bytes())
            )
            == expected_row_count
        )
