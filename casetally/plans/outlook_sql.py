"""DuckDB equivalents of the ``plans.outlook`` queries that can be expressed in SQL."""

from casetally.plans.backlog_sql import PHASE_TRANSITIONS
from casetally.plans.common_sql import DAY, WITH_ARCHIVE

CLOSURE_VOLUME_ANOMALIES = f"""{WITH_ARCHIVE},
grid AS (
    SELECT portfolio, unnest((SELECT list(snapshot_date) FROM outcome_days)) AS closed_date
    FROM (SELECT DISTINCT portfolio FROM case_closures)
),
volumes AS (
    SELECT portfolio, closed_date, count(case_id) AS closed
    FROM grid LEFT JOIN case_closures USING (portfolio, closed_date) GROUP BY ALL
),
centred AS (
    SELECT *, median(closed) OVER (PARTITION BY portfolio, isodow(closed_date)) AS usual_closed
    FROM volumes
)
SELECT *,
    median(abs(closed - usual_closed)) OVER (PARTITION BY portfolio, isodow(closed_date)) AS spread,
    abs(closed - usual_closed) > 5 * greatest(spread, 1) AS is_anomaly
FROM centred"""

BACKLOG_PHASE_PROJECTION = f"""
WITH RECURSIVE observed AS ({PHASE_TRANSITIONS}),
present AS (
    SELECT coalesce(max(phase), '(blank)') AS phase FROM backlog_curr
    GROUP BY case_id, entry_ts, filing_no
),
phases AS (
    SELECT phase FROM present UNION SELECT '(gone)'
    UNION SELECT coalesce(max(phase), '(blank)') FROM backlog_history
        GROUP BY case_id, entry_ts, filing_no, snapshot_date
),
rates AS MATERIALIZED (
    SELECT phase, coalesce(to_phase, phase) AS target, coalesce(share, 1) AS rate
    FROM phases LEFT JOIN observed ON from_phase = phase
),
projected AS (
    SELECT 0 AS step_no, phase, count(present.phase)::DOUBLE AS expected_items
    FROM phases LEFT JOIN present USING (phase) GROUP BY phase
    UNION ALL
    SELECT step_no + 1, target, sum(expected_items * rate)
    FROM projected JOIN rates USING (phase) WHERE step_no < 30 GROUP BY step_no, target
)
FROM projected WHERE step_no > 0"""

BACKLOG_CLEARANCE_PLAN = f"""
WITH requests AS (
    SELECT assignee, case_id, entry_ts, filing_no, min(due_date) AS due_date FROM backlog_curr
    WHERE phase = 'Solicitação' AND assignee IS NOT NULL AND case_id IS NOT NULL GROUP BY ALL
),
pace AS (
    SELECT assignee, ceil(count(*) / count(DISTINCT plan_date))::BIGINT AS per_day FROM work_plan
    WHERE phase = 'Solicitação' AND plan_date <= {DAY} GROUP BY ALL
),
queued AS (
    SELECT requests.*, coalesce(per_day, 1) AS daily_capacity, (row_number() OVER (
        PARTITION BY assignee
        ORDER BY due_date NULLS LAST, case_id, entry_ts NULLS LAST, filing_no NULLS LAST
    ) - 1) // coalesce(per_day, 1) AS waited
    FROM requests LEFT JOIN pace USING (assignee)
)
SELECT * EXCLUDE (waited), DATE '2021-02-01' + (waited + waited // 5 * 2)::INT AS proposed_date,
    coalesce(proposed_date > due_date, false) AS misses_deadline
FROM queued"""

PLAN_OVERLOAD = f"""{WITH_ARCHIVE},
ahead AS (
    SELECT assignee, plan_date, count(*) AS planned FROM kept
    WHERE phase = 'Solicitação' AND plan_date > {DAY}
        AND assignee IS NOT NULL AND case_id IS NOT NULL
    GROUP BY ALL
),
record AS (
    SELECT assignee, sum(closed) AS closed FROM (
        SELECT assignee, closed_date, 1 AS closed FROM closures WHERE case_id IS NOT NULL
        UNION ALL
        SELECT assignee, plan_date, 0 FROM kept
        WHERE phase = 'Solicitação' AND case_id IS NOT NULL
            AND plan_date IN (SELECT snapshot_date FROM backlog_history)
            AND plan_date < (SELECT max(snapshot_date) FROM backlog_history)
    ) GROUP BY assignee, closed_date
)
SELECT assignee, plan_date, planned, count(closed)::INT AS active_days,
    (count(*) FILTER (closed >= planned))::INT AS days_achieved,
    active_days = 0 OR days_achieved < active_days / 2 AS overloaded
FROM ahead LEFT JOIN record USING (assignee) GROUP BY 1, 2, 3"""
