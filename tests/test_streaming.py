"""Tests for streaming jobs with interruptions, truncated input and out-of-order arrival."""

from uuid import uuid4

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from casetally.sources.tables import TABLE_SCHEMAS, read_table
from casetally.streaming import exports, follow_ups
from casetally.streaming.workbooks import WorkbookLandingStream
from tests.support import messy
from tests.support.frames import (
    arrow_table,
    make_df,
    collect_csv_lines,
    collect_tuples,
)
from tests.support.sheets import build_workbook
from tests.support.stops import inject_failure_at_marker


def ingest_rows(job, table_name: str, df) -> None:
    df.write.parquet(f"{job.output}/inbox/{table_name}/{uuid4()}")
    job.catch_up(f"{job.output}/inbox")


def ingest_edge_case_exports(job) -> None:
    """Ingest two exports with null keys, null phases and duplicates, separated by an empty file."""
    request, (first_day, second_day) = "Solicitação", messy.EXPORT_DAYS[:2]
    first_snapshot = [
        (None, request),
        (1, request),
        (1, request),
        (2, request),
        (3, request),
        (4, None),
    ]
    second_snapshot = [(1, "Análise")] * 150 + [
        (2, request),
        (2, None),
        (3, request),
        (3, request),
    ]
    for day, snapshot in (
        (first_day, first_snapshot),
        (first_day, []),
        (second_day, second_snapshot),
    ):
        rows = (
            {"case_id": case_id, "phase": phase, "snapshot_date": day}
            for case_id, phase in snapshot
        )
        export = arrow_table(rows, TABLE_SCHEMAS["backlog_history"].columns)
        ingest_rows(job, "backlog_history", make_df(job.spark, export))


def test_ledger_preserves_null_keys_and_duplicates(spark, output):
    job = exports.ClosureLedgerStream(spark, output)
    ingest_edge_case_exports(job)
    assert collect_tuples(job.read().groupBy("case_id").count()) == [
        (1, 300),
        (2, 1),
        (None, 1),
    ]


def test_adherence_deduplicates_requests_and_ignores_null_case_ids(spark, output):
    common_fields = {"phase": "Solicitação", "plan_date": messy.EXPORT_DAYS[0]}
    allocations = [("a", 1), ("a", 1), ("a", 3), ("b", 2), ("c", None), (None, 4)]
    rows = (
        common_fields | {"row_seq": row_seq, "team": team, "case_id": case_id}
        for row_seq, (team, case_id) in enumerate(allocations)
    )
    plan_df = make_df(spark, arrow_table(rows, TABLE_SCHEMAS["work_plan"].columns))
    job = exports.TeamAdherenceStream(spark, output, plan_df)
    ingest_edge_case_exports(job)
    scores = collect_csv_lines(
        job.read(), "team", "allocated", "closed", "adherence_pct"
    )
    assert scores == ["a,2,1,50.0", "b,1,1,100.0", "c,0,0,"]


def test_only_newer_valid_workbook_replaces_landed_rows(spark, output, monkeypatch):
    job = WorkbookLandingStream(spark, output)

    def ingest_files(*files: tuple[int, str, bytes]) -> None:
        rows = (
            {
                "file_id": file_id,
                "file_name": name,
                "kind": "follow_ups",
                "file_bytes": content,
            }
            for file_id, name, content in files
        )
        table = arrow_table(rows, TABLE_SCHEMAS["workbook_files"].columns)
        ingest_rows(job, "workbook_files", spark.createDataFrame(table))

    def build_case_workbook(*case_ids: int) -> bytes:
        return build_workbook([["Pasta"], *([case_id] for case_id in case_ids)])

    ingest_files(
        (1, "a", build_case_workbook(10, 11)),
        (2, "b", build_case_workbook(20)),
        (8, "c", build_case_workbook(30)),
    )
    inject_failure_at_marker(monkeypatch, 3)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        # The corrupt file is synthetic test data.
        ingest_files(
            (4, "a", build_case_workbook(12)),
            (5, "b", b"cut short"),
            (3, "c", build_case_workbook(31)),
        )
    ingest_files((6, "a", build_case_workbook()))

    assert collect_csv_lines(job.read()) == ["a,3,0,6,0", "b,2,1,2,1", "c,2,0,8,1"]
    assert collect_csv_lines(job.rows.read(), "file_name", "case_id") == [
        "b,20",
        "c,30",
    ]
    assert collect_tuples(job.quarantine.read(), "file_id", "file_bytes") == [
        (5, b"cut short")
    ]
