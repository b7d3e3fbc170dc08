"""Tests for tracking keys through the archive, especially across bitmask boundaries."""

import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from casetally.operators.archive import EXPORTS_PER_BLOCK, Archive
from casetally.sources.tables import read_table
from tests.support.frames import arrow_table, make_df, sort_rows, collect_tuples

BLOCK_SIZE = EXPORTS_PER_BLOCK


@pytest.mark.parametrize(
    "exports",
    [
        1,
        2,
        BLOCK_SIZE,
        BLOCK_SIZE + 1,
        BLOCK_SIZE + 2,
        2 * BLOCK_SIZE,
        2 * BLOCK_SIZE + 1,
    ],
)
def test_steps_and_runs_match_sequential_scan_of_exports(spark, exports):
    rng = random.Random(exports)
    days = sorted(
        date(2020, 1, 1) + timedelta(offset)
        for offset in rng.sample(range(400), exports)
    )
    presence_rates = {None: 1.0, 1: 0.9, 2: 0.5, 3: 0.5, 4: 0.1}
    presence_by_case = {
        case_id: [rng.random() < rate for _ in days]
        for case_id, rate in presence_rates.items()
    }

    rows, expected_steps, expected_runs = [], [], []
    for case_id, flags in presence_by_case.items():
        rows += [
            {"case_id": case_id, "snapshot_date": day}
            for day, present in zip(days, flags)
            if present
        ] * 2
        expected_steps += [
            (case_id, index, *pair)
            for index, pair in enumerate(zip(flags, flags[1:]))
            if any(pair)
        ]
        for (_, present), indices in groupby(
            range(exports), lambda index: (index // BLOCK_SIZE, flags[index])
        ):
            if present and (run := list(indices)):
                expected_runs.append(
                    (case_id, days[run[0]], [*days, None][run[-1] + 1])
                )

    archive = Archive(make_df(spark, arrow_table(rows, ["case_id", "snapshot_date"])))
    actual_df = archive.steps(archive.rows, ["case_id"], listed=lit(True))
    assert collect_tuples(
        actual_df, "case_id", "export_no", "listed", "listed_next"
    ) == sort_rows(expected_steps)
    packed_df = archive.pack(archive.rows, ["case_id"], listed=lit(True))
    actual_df = archive.runs(packed_df, "listed")
    assert collect_tuples(actual_df, "case_id", "valid_from", "valid_to") == sort_rows(
        expected_runs
    )
