from datetime import date

from casetally.operators.archive import Archive
from casetally.operators.scheduling import plan_overload
from casetally.sources.tables import TABLE_SCHEMAS
from tests.support.frames import arrow_table, make_df, collect_csv_lines


def test_plan_overload_counts_days_without_closures(spark):
    def build_requests(
        table: str, date_column: str, assignments: list[tuple[str, int]]
    ):
        rows = (
            {
                "row_seq": case_id,
                "case_id": case_id,
                "phase": "Solicitação",
                "assignee": assignee,
            }
            | {date_column: date(2021, 1, day)}
            for case_id, (assignee, day) in enumerate(assignments)
        )
        return make_df(spark, arrow_table(rows, TABLE_SCHEMAS[table].columns))

    # Each request appears in only one snapshot, so it closes on that snapshot's date.
    closed = [("steady", 4), ("steady", 5), ("steady", 6), ("seldom", 4), ("other", 7)]
    planned = [
        (assignee, day)
        for assignee in ("steady", "seldom", "never")
        for day in (4, 5, 6, 11)
    ]
    plan_df = build_requests("work_plan", "plan_date", planned + [("new", 11)] * 500)
    archive = Archive(build_requests("backlog_history", "snapshot_date", closed))
    assert collect_csv_lines(
        plan_overload(plan_df, archive, date(2021, 1, 8)).drop("plan_date")
    ) == [
        "never,1,3,0,True",
        "new,500,0,0,True",
        "seldom,1,3,1,True",
        "steady,1,3,3,False",
    ]
