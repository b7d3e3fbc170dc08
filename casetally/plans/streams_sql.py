"""DuckDB SQL batch equivalents of the final outputs of ``plans.streams``."""

from casetally.plans.common_sql import (
    PLAN_DEDUP_WINDOW,
    ADHERENCE_COUNTS,
    PERCENTAGE,
    PORTFOLIO,
    REQUEST_JOIN_CONDITION,
    SLOT_PARTITION,
    WITH_ARCHIVE,
)

STREAM_CLOSURE_LEDGER = f"{WITH_ARCHIVE} FROM closures"

STREAM_PLAN_ADHERENCE = f"""{WITH_ARCHIVE}
SELECT *, {PERCENTAGE} AS adherence_pct
FROM (SELECT team, plan_date, {ADHERENCE_COUNTS} FROM scored WHERE team IS NOT NULL GROUP BY ALL)"""

STREAM_OVERDUE_ALERTS = """
SELECT case_id, entry_ts, filing_no, due_date, snapshot_date AS alert_date,
    (snapshot_date - due_date)::INT AS days_overdue, assignee
FROM backlog_history
WHERE case_id IS NOT NULL AND phase = 'Solicitação' AND due_date < snapshot_date
QUALIFY row_number() OVER (
    PARTITION BY case_id, entry_ts, filing_no, due_date
    ORDER BY snapshot_date, assignee DESC NULLS LAST
) = 1"""

STREAM_FOLLOW_UP_DEDUP = """
SELECT case_id, entry_ts, assignee, done_ts, min(file_day) AS file_day
FROM follow_up_history GROUP BY ALL"""

STREAM_FOLLOW_UP_HOURLY = """
SELECT team, date_trunc('hour', done_ts) AS hour_start, count(*) AS follow_up_rows,
    count(*) FILTER (file_day > done_ts::DATE) AS filed_late
FROM follow_up_history WHERE file_day - done_ts::DATE BETWEEN 0 AND 7 GROUP BY 1, 2"""

STREAM_PRODUCTION_PROGRESS = f"""{WITH_ARCHIVE}
SELECT *, {PERCENTAGE} AS adherence_pct FROM (
    SELECT portfolio, file_day, (
        SELECT count(case_id) FROM recoded b
        WHERE b.portfolio = a.portfolio AND b.plan_date = a.file_day AND b.phase = 'Follow Up'
    ) AS allocated, closed
    FROM (
        SELECT {PORTFOLIO} AS portfolio, file_day, count(case_id) AS closed FROM follow_up_history
        WHERE portfolio IS NOT NULL GROUP BY ALL
    ) a
)"""

STREAM_PLAN_FOLLOW_UP_MATCH = f"""
SELECT *, CASE WHEN first_filed = plan_date THEN 'on_day' WHEN first_filed > plan_date THEN 'late'
    ELSE 'unmatched' END AS outcome
FROM (
    SELECT row_seq, case_id, entry_ts, plan_date, (
        SELECT min(file_day) FROM follow_up_history b
        WHERE {REQUEST_JOIN_CONDITION} AND file_day BETWEEN a.plan_date AND a.plan_date + 3
    ) AS first_filed
    FROM work_plan a
    WHERE case_id IS NOT NULL AND plan_date IS NOT NULL AND phase IN ('Finalizado', 'Follow Up')
)"""

STREAM_PLAN_UPSERT = f"""{WITH_ARCHIVE}
SELECT *, count(*) OVER ({SLOT_PARTITION}) AS versions_seen FROM recoded
QUALIFY row_number() OVER ({PLAN_DEDUP_WINDOW}) = 1"""
