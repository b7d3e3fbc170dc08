"""Property-based tests of core operators against row-by-row references, with many ties and nulls."""

from datetime import date, datetime, timedelta

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from casetally.operators import closures, work_plan
from casetally.rules import ITEM_KEY, PLAN_SLOT_KEY, REQUEST_KEY
from casetally.sources.tables import TABLE_SCHEMAS, LEDGER_COLUMNS
from tests.support.frames import arrow_table, make_df, sort_rows, collect_tuples

DAY = date(2021, 1, 29)
REQUESTED_PHASE = "Solicitação"

ROWS_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {
            "case_id": st.sampled_from([1, None, -1]),
            "entry_ts": st.sampled_from([None, datetime(2021, 1, 4)]),
            "filing_no": st.sampled_from([None, "1"]),
            "phase": st.sampled_from(
                [REQUESTED_PHASE, REQUESTED_PHASE, None, "Análise", "Triagem"]
            ),
            "assignee": st.sampled_from([None, "u1"]),
            "due_date": st.sampled_from([None, DAY, DAY + timedelta(1)]),
            "plan_date": st.sampled_from([DAY, DAY - timedelta(1), None]),
        }
    ),
    min_size=8,
    max_size=40,
)
# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
few_examples = settings(
    max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate]
)


def values(row: dict, columns) -> tuple:
    return tuple(row.get(name) for name in columns)


@few_examples
@given(before=ROWS_STRATEGY, after=ROWS_STRATEGY)
def test_closures_match_nested_loop_reference(spark, before, after):
    passthrough_columns = LEDGER_COLUMNS[:-2]
    expected_fan_out = []
    expected_once = []
    for old in (row for row in before if row["phase"] == REQUESTED_PHASE):
        phases = [
            new["phase"]
            for new in after
            if values(new, ITEM_KEY) == values(old, ITEM_KEY)
        ]
        expected_fan_out += [
            values(old, passthrough_columns)
            for phase in phases or [None]
            if phase != REQUESTED_PHASE
        ]
        expected_once += [values(old, passthrough_columns)] * (
            REQUESTED_PHASE not in phases
        )

    columns = TABLE_SCHEMAS["backlog_prev"].columns
    snapshots = [make_df(spark, arrow_table(rows, columns)) for rows in (before, after)]
    assert collect_tuples(
        closures.request_closures(*snapshots, DAY), *passthrough_columns
    ) == sort_rows(expected_fan_out)
    assert collect_tuples(
        closures.request_closures_once(*snapshots, DAY), *passthrough_columns
    ) == sort_rows(expected_once)


@few_examples
@given(
    plan=ROWS_STRATEGY, closed=ROWS_STRATEGY, ledger_day=st.sampled_from([None, DAY])
)
def test_plan_matching_equals_stable_sort_and_lookup_reference(
    spark, plan, closed, ledger_day
):
    plan = [row | {"row_seq": row_seq} for row_seq, row in enumerate(plan)]
    closed = [row | {"stage": row["phase"], "closed_date": DAY} for row in closed]
    sorted_by_due_date = sorted(plan, key=lambda row: row["due_date"] or date.max)
    first_row_by_slot = {}
    for row in sorted(
        sorted_by_due_date, key=lambda row: row["phase"] or "", reverse=True
    ):
        first_row_by_slot.setdefault(values(row, PLAN_SLOT_KEY), row)
    closed_keys = {
        values(row, [*REQUEST_KEY, "stage", "closed_date"]) for row in closed
    }
    expected = sort_rows(
        (
            row["row_seq"],
            row["phase"],
            row["case_id"] if join_key in closed_keys else None,
        )
        for row in first_row_by_slot.values()
        for join_key in [values(row, [*REQUEST_KEY, "phase", "plan_date"])]
    )

    plan_df = make_df(
        spark, arrow_table(plan[::-1], TABLE_SCHEMAS["work_plan"].columns)
    )
    ledger_df = make_df(spark, arrow_table(closed, LEDGER_COLUMNS))
    compared_columns = ("row_seq", "phase", "closed_case_id")
    assert (
        collect_tuples(
            work_plan.match_plan_to_ledger(plan_df, ledger_df, ledger_day),
            *compared_columns
        )
        == expected
    )
    expected_requests = [row for row in expected if row[1] == REQUESTED_PHASE]
    assert (
        collect_tuples(
            work_plan.plan_status(plan_df, ledger_df, ledger_day), *compared_columns
        )
        == expected_requests
    )
