"""Incremental jobs must produce the same table regardless of batching, interruptions or reruns."""

import pytest

from casetally.jobs import merges
from casetally.jobs.backfill import backfill_ledger
from casetally.sources.tables import read_table
from tests.support.frames import make_df, collect_csv_lines, collect_tuples
from tests.support.messy import EXPORT_DAYS


def test_merge_does_not_rewrite_items_missing_from_snapshot(spark, output):
    state = merges.BacklogState(spark, output)
    for day, case_ids in enumerate(["123", "23", "13"], 1):
        rows = "".join(f"\n{case_id},2021-01-0{day}" for case_id in case_ids)
        header = "case_id,snapshot_date,entry_ts,filing_no,phase,assignee,team"
        state.merge(make_df(spark, header + rows))
    assert all(
        folder.endswith("part=open") for folder in state.table.superseded_folders()
    )
    assert collect_csv_lines(
        state.read(), "case_id", "first_seen", "exports_seen", "is_open"
    ) == [
        "1,2021-01-01,2,True",
        "2,2021-01-01,2,False",
        "3,2021-01-01,3,True",
    ]
