"""DuckDB SQL equivalents of the queries in ``plans.audits``."""

from casetally.plans.common_sql import (
    PLAN_DEDUP_WINDOW,
    DAY,
    ITEM_JOIN_CONDITION,
    WITH_ARCHIVE,
    WITH_DAY,
)

_BACKLOG_COLUMNS = (
    "case_id entry_ts filing_no portfolio request_type phase assignee due_date"
)
_PROFILED_COLUMNS = {
    "backlog_prev": _BACKLOG_COLUMNS,
    "backlog_curr": _BACKLOG_COLUMNS,
    "follow_ups": "case_id entry_ts portfolio phase assignee",
    "work_plan": "case_id entry_ts portfolio request_type phase assignee due_date plan_date",
}
_LABELS = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, {column} AS spelling FROM {table}"
    for table in _PROFILED_COLUMNS
    for column in ("portfolio", "phase")
)

INPUT_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
        count(*) - count({column}) AS null_rows, count(DISTINCT {column}) AS distinct_values,
        (SELECT coalesce(max(n), 0) FROM (
            SELECT count({column}) AS n FROM {table} GROUP BY {column}
        )) AS top_value_rows
    FROM {table}"""
    for table, columns in _PROFILED_COLUMNS.items()
    for column in columns.split()
)

LABEL_VARIANT_AUDIT = rf"""
SELECT column_name, spelling, first_value(spelling) OVER family AS usual_spelling, spelling_rows,
    max(spelling_rows) OVER family AS usual_rows
FROM (
    SELECT column_name, spelling, count(*) AS spelling_rows,
        trim(regexp_replace(lower(strip_accents(spelling)), '[\s\pZ]+', ' ', 'g')) AS folded
    FROM ({_LABELS}) WHERE spelling IS NOT NULL GROUP BY 1, 2
)
WINDOW family AS (PARTITION BY column_name, folded ORDER BY spelling_rows DESC, spelling)
QUALIFY spelling != usual_spelling"""

PLAN_VALIDATION = """
SELECT row_seq, case_id, portfolio, phase, plan_date, concat_ws(',',
    CASE WHEN case_id IS NULL THEN 'no_case_id' END,
    CASE WHEN portfolio IS NULL THEN 'no_portfolio' END,
    CASE WHEN phase IS NULL THEN 'no_phase' END,
    CASE WHEN plan_date IS NULL THEN 'no_plan_date' END,
    CASE WHEN case_id < 0 THEN 'negative_case_id' END,
    CASE WHEN plan_date < entry_ts::DATE THEN 'planned_before_entry' END
) AS faults
FROM work_plan WHERE faults != ''"""

PLAN_DUPLICATE_AUDIT = f"""{WITH_DAY}
SELECT a.row_seq, a.case_id, a.plan_date, a.kept_row_seq,
    CASE WHEN a.phase IS DISTINCT FROM b.phase THEN 'phase'
        WHEN a.due_date IS DISTINCT FROM b.due_date THEN 'due_date'
        ELSE 'row_seq' END AS decided_by,
    a.phase IS NOT DISTINCT FROM 'Solicitação' AND b.phase IS DISTINCT FROM 'Solicitação'
        AS request_evicted
FROM (SELECT *, first_value(row_seq) OVER ({PLAN_DEDUP_WINDOW}) AS kept_row_seq FROM recoded) a
JOIN recoded b ON b.row_seq = a.kept_row_seq
WHERE a.plan_date <= {DAY} AND a.row_seq != a.kept_row_seq"""

JOIN_KEY_AUDIT = f"""
SELECT case_id, entry_ts, filing_no,
    (case_id IS NULL)::INT + (entry_ts IS NULL)::INT + (filing_no IS NULL)::INT AS null_fields,
    prev_rows, curr_rows,
    CASE WHEN curr_rows = 0 THEN requests ELSE requests * outside END AS closures_counted,
    (requests > 0 AND outside = curr_rows)::BIGINT AS closures_expected
FROM (
    SELECT *,
        (SELECT count(*) FROM backlog_prev b WHERE {ITEM_JOIN_CONDITION}) AS prev_rows,
        (SELECT count(*) FROM backlog_curr b WHERE {ITEM_JOIN_CONDITION}) AS curr_rows,
        (SELECT count(*) FROM backlog_prev b WHERE {ITEM_JOIN_CONDITION} AND phase = 'Solicitação')
            AS requests,
        (SELECT count(*) FROM backlog_curr b
            WHERE {ITEM_JOIN_CONDITION} AND phase IS DISTINCT FROM 'Solicitação') AS outside
    FROM (
        SELECT case_id, entry_ts, filing_no FROM backlog_prev
        UNION SELECT case_id, entry_ts, filing_no FROM backlog_curr
    ) a
) WHERE null_fields > 0 OR prev_rows > 1 OR curr_rows > 1"""

REKEYED_FALSE_CLOSURES = f"""
WITH lost AS (
    SELECT DISTINCT case_id, entry_ts, filing_no FROM backlog_prev a
    WHERE phase = 'Solicitação' AND NOT EXISTS (FROM backlog_curr b WHERE {ITEM_JOIN_CONDITION})
),
gained AS (
    SELECT DISTINCT case_id, entry_ts, filing_no FROM backlog_curr a
    WHERE phase = 'Solicitação' AND NOT EXISTS (FROM backlog_prev b WHERE {ITEM_JOIN_CONDITION})
)
SELECT a.case_id, a.entry_ts, a.filing_no, count(*) FILTER (a.entry_ts = b.entry_ts) AS same_entry,
    count(*) FILTER (a.filing_no = b.filing_no) AS same_filing
FROM lost a JOIN gained b ON a.case_id = b.case_id
GROUP BY 1, 2, 3 HAVING same_entry + same_filing > 0"""

EXPORT_COMPLETENESS_CHECK = f"""{WITH_ARCHIVE},
days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
        AS export_date
    FROM calendar
),
sizes AS (
    SELECT snapshot_date, next_date, count(*) AS n,
        count(DISTINCT (case_id, entry_ts, filing_no)) FILTER (NOT stays) AS vanishing
    FROM (
        SELECT *, EXISTS (
            FROM backlog_history b WHERE {ITEM_JOIN_CONDITION} AND b.snapshot_date = a.next_date
        ) AS stays FROM listings a
    ) GROUP BY ALL
)
SELECT export_date, coalesce(own.n, 0) AS export_rows, earlier.n AS previous_rows,
    CASE WHEN own.n > 0 THEN earlier.vanishing END AS vanished_items,
    CASE WHEN own.n IS NULL THEN 'missing' WHEN own.n * 4 < earlier.n * 3 THEN 'short'
        ELSE 'ok' END AS status
FROM days LEFT JOIN sizes own ON own.snapshot_date = export_date
LEFT JOIN sizes earlier ON earlier.snapshot_date < export_date AND export_date <= earlier.next_date
"""

CLOSURE_AUDIT_SAMPLE = f"""{WITH_ARCHIVE}
SELECT portfolio, closed_date,
    row_number() OVER (
        PARTITION BY portfolio, closed_date ORDER BY sha256(closed_date || '|' || case_id)
    )::INT AS draw_no,
    case_id, count(*) OVER (PARTITION BY portfolio, closed_date) AS closed_cases
FROM (SELECT DISTINCT portfolio, closed_date, case_id FROM case_closures) QUALIFY draw_no <= 5"""

FOLLOW_UP_RECONCILIATION = """
WITH finished AS (
    SELECT case_id, entry_ts, min(snapshot_date) AS first_finished,
        max(snapshot_date) AS last_finished
    FROM backlog_history WHERE phase = 'Finalizado' AND case_id IS NOT NULL GROUP BY ALL
)
SELECT coalesce(a.case_id, b.case_id) AS case_id, coalesce(a.entry_ts, b.entry_ts) AS entry_ts,
    first_finished, last_finished, count(file_day) AS listed_rows,
    min(file_day) FILTER (file_day >= first_finished) AS first_filed,
    CASE WHEN first_finished IS NULL THEN 'never_seen_finished'
        WHEN first_filed IS NOT NULL THEN 'followed_up'
        WHEN last_finished = (SELECT max(snapshot_date) FROM backlog_history) THEN 'waiting'
        ELSE 'left_without_follow_up' END AS status
FROM finished a FULL JOIN (FROM follow_up_history WHERE case_id IS NOT NULL) b
    ON a.case_id = b.case_id AND a.entry_ts IS NOT DISTINCT FROM b.entry_ts
GROUP BY 1, 2, 3, 4"""
