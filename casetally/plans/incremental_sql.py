"""DuckDB SQL equivalents of ``plans.incremental``, each computed as a full refresh."""

from casetally.plans.common_sql import ASSIGNMENT_ORDER, PORTFOLIO, WITH_ARCHIVE

_WITH_STATES = f"""{WITH_ARCHIVE},
states AS (
    FROM listings QUALIFY row_number() OVER (
        PARTITION BY case_id, entry_ts, filing_no, snapshot_date ORDER BY {ASSIGNMENT_ORDER}
    ) = 1
)"""

LEDGER_BACKFILL = f"{WITH_ARCHIVE} FROM ledger"

BACKLOG_STATE_UPSERT = f"""{_WITH_STATES}
SELECT case_id, entry_ts, filing_no, phase, assignee, team,
    min(snapshot_date) OVER item AS first_seen, snapshot_date AS last_seen,
    count(*) OVER item AS exports_seen, next_date IS NULL AS is_open
FROM states WINDOW item AS (PARTITION BY case_id, entry_ts, filing_no)
QUALIFY snapshot_date = max(snapshot_date) OVER item"""

BACKLOG_VERSIONS_MERGE = f"""{_WITH_STATES},
runs AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) - row_number() OVER (
        PARTITION BY case_id, entry_ts, filing_no, phase, assignee, team ORDER BY snapshot_date
    ) AS run FROM states
)
SELECT case_id, entry_ts, filing_no, min(snapshot_date) AS valid_from,
    last(next_date ORDER BY snapshot_date) AS valid_to,
    row_number() OVER (PARTITION BY case_id, entry_ts, filing_no ORDER BY min(snapshot_date))::INT
        AS version_no,
    phase, assignee, team
FROM runs GROUP BY case_id, entry_ts, filing_no, phase, assignee, team, run"""

LATE_FOLLOW_UP_RESTATEMENT = f"""
WITH filed AS (
    SELECT {PORTFOLIO} AS portfolio, file_day, coalesce(done_ts::DATE, file_day) AS work_day
    FROM follow_up_history WHERE case_id IS NOT NULL AND portfolio IS NOT NULL
)
SELECT portfolio, report_date, count(*) FILTER (file_day = report_date) AS as_filed,
    count(*) FILTER (work_day = report_date) AS restated,
    count(*) FILTER (work_day = report_date AND file_day > work_day) AS filed_late
FROM (SELECT *, unnest(list_distinct([file_day, work_day])) AS report_date FROM filed)
GROUP BY 1, 2"""
