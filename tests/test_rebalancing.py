from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from casetally.operators.rebalancing import rebalance
from casetally.plans import outlook
from casetally.plans.outlook_sql import BACKLOG_CLEARANCE_PLAN
from tests.support.frames import make_df, collect_csv_lines, run_sql, collect_tuples
from tests.support.messy import write_tables

DAY, MONDAY = date(2021, 1, 29), date(2021, 2, 1)
TEAMS_SQL = """SELECT assignee, team FROM backlog_curr WHERE assignee IS NOT NULL AND team IS NOT NULL
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY assignee ORDER BY -count(*), team) = 1"""
DAILY_RATE_SQL = f"""SELECT assignee, ceil(count(*) / count(DISTINCT plan_date))::INT AS per_day
    FROM work_plan WHERE phase = 'Solicitação' AND plan_date <= '{DAY}' GROUP BY ALL"""


@pytest.fixture(scope="module")
def paired_tables(sample_tables, tmp_path_factory) -> str:
    """Write the sample with all backlog and plan rows doubled, giving backlog copies a new filing number."""
    duplicate_sql = (
        "SELECT * REPLACE (concat(filing_no, '/2') AS filing_no) FROM backlog_curr"
    )
    tables = {
        "backlog_curr": run_sql(
            sample_tables, f"FROM backlog_curr UNION ALL {duplicate_sql}"
        ),
        "work_plan": run_sql(sample_tables, "FROM work_plan UNION ALL FROM work_plan"),
    }
    return write_tables(tmp_path_factory.mktemp("paired"), tables)


@pytest.fixture(
    scope="module", params=["sample_tables", "paired_tables", "messy_tables"]
)
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def proposal(spark, folder):
    return outlook.workload_rebalancing(spark, folder).toArrow()


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@pytest.mark.parametrize("folder", ["sample_tables", "paired_tables"], indirect=True)
def test_avoided_deadline_misses_exceed_reassignments(proposal):
    pdf = proposal.to_pandas()
    avoided_misses = pdf.missed_before.sum() - pdf.missed_after.sum()
    assert avoided_misses > 0.1 * pdf.missed_before.sum()
    assert avoided_misses > 1.3 * pdf.handed_over.sum()


def test_reassigns_whole_cases_and_no_more_than_needed(spark):
    backlog_df = make_df(
        spark,
        """case_id,entry_ts,filing_no,phase,team,assignee,due_date
        1,,a,Solicitação,G1,busy,2021-01-20
        1,,b,Solicitação,G1,busy,2021-01-20
        2,,a,Solicitação,G1,busy,2021-02-02
        2,,b,Solicitação,G1,busy,2021-02-02
        3,,a,Solicitação,G1,busy,2021-02-03
        4,,a,Solicitação,G1,busy,2021-02-04
        8,,a,Análise,G1,idle,
        9,,a,Análise,G2,elsewhere,""",
    )
    result_df = rebalance(backlog_df, make_df(spark, "assignee,phase,plan_date"), DAY)
    assert collect_csv_lines(
        result_df, "case_id", "new_assignee", "missed_before", "missed_after"
    ) == [
        *["1,busy,True,True"] * 2,
        *["2,idle,True,False"] * 2,
        "3,busy,True,False",
        "4,busy,True,False",
    ]


def test_capacity_left_after_single_request_is_allocated_to_whole_case(spark):
    backlog_df = make_df(
        spark,
        """case_id,entry_ts,filing_no,phase,team,assignee,due_date
        1,,a,Solicitação,G1,busy,2021-01-20
        2,,a,Solicitação,G1,busy,2021-02-01
        3,,a,Solicitação,G1,busy,2021-02-02
        3,,b,Solicitação,G1,busy,2021-02-02
        4,,a,Solicitação,G1,busy,2021-02-02
        4,,b,Solicitação,G1,busy,2021-02-02
        8,,a,Análise,G1,idle,
        9,,a,Análise,G1,idle too,""",
    )
    result_df = rebalance(backlog_df, make_df(spark, "assignee,phase,plan_date"), DAY)
    assert collect_csv_lines(
        result_df.where("handed_over"), "case_id", "new_assignee"
    ) == [
        "2,idle",
        *["3,idle too"] * 2,
    ]
    assert collect_csv_lines(result_df.where("missed_after"), "case_id") == ["1", "4"]
