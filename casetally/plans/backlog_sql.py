"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``plans.backlog``."""

from casetally.plans.common_sql import (
    ASSIGNMENT_ORDER,
    PORTFOLIO,
    ITEM_JOIN_CONDITION,
    REQUEST_JOIN_CONDITION,
    WITH_ARCHIVE,
)

_DEDUP_BY_ITEM = f"""QUALIFY row_number() OVER (
    PARTITION BY case_id, entry_ts, filing_no ORDER BY {ASSIGNMENT_ORDER}
) = 1"""

SNAPSHOT_CHANGES = f"""
SELECT coalesce(a.case_id, b.case_id) AS case_id, coalesce(a.entry_ts, b.entry_ts) AS entry_ts,
    coalesce(a.filing_no, b.filing_no) AS filing_no,
    CASE WHEN a.listed IS NULL THEN 'new' WHEN b.listed IS NULL THEN 'gone'
        WHEN a.phase IS DISTINCT FROM b.phase THEN 'phase_changed'
        WHEN a.team IS DISTINCT FROM b.team OR a.assignee IS DISTINCT FROM b.assignee
            THEN 'reassigned'
        ELSE 'unchanged' END AS change_type,
    a.phase AS phase_before, b.phase AS phase_after, a.team AS team_before, b.team AS team_after,
    a.assignee AS assignee_before, b.assignee AS assignee_after
FROM (SELECT *, true AS listed FROM backlog_prev {_DEDUP_BY_ITEM}) a
FULL JOIN (SELECT *, true AS listed FROM backlog_curr {_DEDUP_BY_ITEM}) b ON {ITEM_JOIN_CONDITION}"""

BACKLOG_FLOW_BALANCE = f"""{WITH_ARCHIVE},
stock AS (
    SELECT DISTINCT snapshot_date, {PORTFOLIO} AS portfolio, case_id, entry_ts, filing_no
    FROM backlog_history WHERE phase = 'Solicitação' AND portfolio IS NOT NULL
),
paired AS (
    SELECT c.snapshot_date, portfolio, c.next_date,
        bool_or(s.snapshot_date = c.snapshot_date) AS earlier,
        bool_or(s.snapshot_date = c.next_date) AS later
    FROM calendar c JOIN stock s ON s.snapshot_date BETWEEN c.snapshot_date AND c.next_date
    GROUP BY 1, 2, 3, case_id, entry_ts, filing_no
)
SELECT snapshot_date, portfolio, next_date, count(*) FILTER (earlier) AS opening,
    count(*) FILTER (NOT earlier) AS inflow, count(*) FILTER (NOT later) AS outflow,
    count(*) FILTER (later) AS closing
FROM paired GROUP BY ALL"""

BACKLOG_AGING = f"""
SELECT snapshot_date, {PORTFOLIO} AS portfolio,
    CASE WHEN age BETWEEN 0 AND 7 THEN '0-7' WHEN age BETWEEN 8 AND 30 THEN '8-30'
        WHEN age BETWEEN 31 AND 90 THEN '31-90' WHEN age >= 91 THEN '91+'
        ELSE 'unknown' END AS age_band,
    count(*) AS open_rows, count(*) FILTER (due_date < snapshot_date) AS overdue_rows
FROM (SELECT *, snapshot_date - entry_ts::DATE AS age FROM backlog_history)
WHERE phase = 'Solicitação' AND case_id IS NOT NULL AND portfolio IS NOT NULL GROUP BY 1, 2, 3"""

PHASE_TRANSITIONS = f"""{WITH_ARCHIVE},
states AS (
    SELECT case_id, entry_ts, filing_no, snapshot_date, next_date,
        coalesce(max(phase), '(blank)') AS state
    FROM listings GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_phase) AS share FROM (
    SELECT a.state AS from_phase, coalesce(b.state, '(gone)') AS to_phase, count(*) AS moves
    FROM states a LEFT JOIN states b ON {ITEM_JOIN_CONDITION} AND b.snapshot_date = a.next_date
    WHERE a.next_date IS NOT NULL GROUP BY ALL
)"""

REOPENED_REQUESTS = f"""{WITH_ARCHIVE},
returns AS (
    SELECT *, lead(snapshot_date) OVER (
        PARTITION BY case_id, entry_ts, filing_no ORDER BY snapshot_date
    ) AS back_on
    FROM (
        SELECT DISTINCT case_id, entry_ts, filing_no, snapshot_date, next_date FROM listings
        WHERE phase = 'Solicitação' AND case_id IS NOT NULL
    )
)
SELECT case_id, entry_ts, filing_no, snapshot_date AS left_after, back_on,
    (back_on - snapshot_date)::INT AS days_away,
    NOT EXISTS (
        FROM backlog_history b
        WHERE {ITEM_JOIN_CONDITION} AND b.snapshot_date > a.snapshot_date AND b.snapshot_date < a.back_on
    ) AS vanished
FROM returns a WHERE back_on > next_date"""

CLOSURE_DEADLINE_COMPLIANCE = f"""{WITH_ARCHIVE}
SELECT portfolio, date_trunc('month', closed_date)::DATE AS month_start,
    count(*) FILTER (closed_date <= due_date) AS on_time,
    count(*) FILTER (closed_date > due_date) AS late,
    count(*) FILTER (due_date IS NULL) AS no_deadline,
    avg(closed_date - due_date) FILTER (closed_date > due_date) AS mean_days_late
FROM case_closures GROUP BY 1, 2"""

CLOSURE_LEAD_TIMES = f"""{WITH_ARCHIVE}
SELECT portfolio, request_type, count(*) AS closures, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS p50_days,
    list(days ORDER BY days)[(count(*) * 9 + 9) // 10] AS p90_days, max(days) AS max_days
FROM (SELECT *, (closed_date - entry_ts::DATE)::INT AS days FROM case_closures)
WHERE entry_ts IS NOT NULL AND request_type IS NOT NULL GROUP BY 1, 2"""

# Each item's first continuous interval in the request phase.
FIRST_SPELLS = f"""{WITH_ARCHIVE},
requests AS (FROM listings WHERE phase = 'Solicitação' AND case_id IS NOT NULL)
SELECT case_id, entry_ts, filing_no, min(snapshot_date) AS start_date,
    min(next_date) FILTER (NOT stays) AS exit_date,
    first(request_type ORDER BY snapshot_date, request_type DESC NULLS LAST) AS request_type
FROM (
    SELECT *, EXISTS (FROM requests b WHERE {ITEM_JOIN_CONDITION} AND b.snapshot_date = a.next_date) AS stays
    FROM requests a
) GROUP BY 1, 2, 3"""

REQUEST_SURVIVAL_CURVE = f"""
WITH spells AS (
    SELECT request_type, exit_date, (
        coalesce(exit_date, (SELECT max(snapshot_date) FROM backlog_history)) - start_date
    )::INT AS days_open
    FROM ({FIRST_SPELLS})
    WHERE request_type IS NOT NULL AND start_date > (SELECT min(snapshot_date) FROM backlog_history)
),
steps AS (
    SELECT request_type, days_open, (
        SELECT count(*) FROM spells b
        WHERE b.request_type = a.request_type AND b.days_open >= a.days_open
    ) AS at_risk, exits
    FROM (SELECT request_type, days_open, count(exit_date) AS exits FROM spells GROUP BY ALL) a
    WHERE exits > 0
)
SELECT *,
    product(1 - exits / at_risk) OVER (PARTITION BY request_type ORDER BY days_open) AS survival
FROM steps"""

FOLLOW_UP_LAG = f"""{WITH_ARCHIVE}
SELECT *, (file_day - closed_date)::INT AS lag_days FROM (
    SELECT *, (
        SELECT max(closed_date) FROM closures b WHERE {REQUEST_JOIN_CONDITION} AND closed_date <= a.file_day
    ) AS closed_date
    FROM (
        SELECT case_id, entry_ts, file_day, count(*) AS listed_rows FROM follow_up_history
        WHERE case_id IS NOT NULL GROUP BY ALL
    ) a
)"""
