"""DuckDB SQL equivalents of the queries in ``plans.history``."""

from casetally.plans.common_sql import (
    DAY,
    ADHERENCE_COUNTS,
    PERCENTAGE,
    PORTFOLIO,
    REQUEST_JOIN_CONDITION,
    WITH_ARCHIVE,
)

PLAN_ADHERENCE_HISTORY = f"""{WITH_ARCHIVE}
SELECT *, {PERCENTAGE} AS adherence_pct FROM (
    SELECT portfolio, plan_date, {ADHERENCE_COUNTS} FROM scored WHERE portfolio IS NOT NULL GROUP BY ALL
)"""

PLAN_ADHERENCE_YEAR_MONTH = f"""{WITH_ARCHIVE}
SELECT *, {PERCENTAGE} AS adherence_pct FROM (
    SELECT portfolio, year(plan_date)::INT AS plan_year, month(plan_date)::INT AS plan_month,
        split_part('JAN FEV MAR ABR MAI JUN JUL AGO SET OUT NOV DEZ', ' ', month(plan_date))
            AS period,
        {ADHERENCE_COUNTS}
    FROM scored WHERE portfolio IS NOT NULL GROUP BY ALL
)"""

PRODUCTION_ADHERENCE_HISTORY = f"""{WITH_ARCHIVE},
planned AS (
    SELECT portfolio, phase, plan_date, count(case_id) AS allocated FROM recoded
    WHERE portfolio IS NOT NULL AND phase IS NOT NULL AND plan_date IN (FROM outcome_days)
    GROUP BY ALL
),
done AS (
    SELECT {PORTFOLIO} AS portfolio, stage AS phase, closed_date AS plan_date, count(case_id) AS n
    FROM ledger GROUP BY ALL
)
SELECT planned.*, coalesce(n, 0) AS closed, {PERCENTAGE} AS adherence_pct
FROM planned LEFT JOIN done USING (portfolio, phase, plan_date)"""

PRODUCTION_ADHERENCE_CALENDAR = f"""
SELECT *, {PERCENTAGE} AS adherence_pct FROM (
    SELECT portfolio, phase, coalesce(month, year, 'TOTAL') AS period,
        sum(allocated)::BIGINT AS allocated, sum(closed)::BIGINT AS closed
    FROM (
        SELECT *, strftime(plan_date, '%Y') AS year, strftime(plan_date, '%Y-%m') AS month
        FROM ({PRODUCTION_ADHERENCE_HISTORY})
    )
    GROUP BY portfolio, phase, ROLLUP (year, month)
)"""

ASSIGNEE_SCORECARD = f"""{WITH_ARCHIVE}
SELECT *, {PERCENTAGE} AS adherence_pct,
    rank() OVER (PARTITION BY team ORDER BY closed / allocated DESC)::INT AS team_rank
FROM (
    SELECT team, assignee, {ADHERENCE_COUNTS} FROM scored
    WHERE case_id IS NOT NULL AND team IS NOT NULL AND assignee IS NOT NULL GROUP BY ALL
)"""

ADHERENCE_DRILLDOWN = f"""{WITH_ARCHIVE}
SELECT *, {PERCENTAGE} AS adherence_pct FROM (
    SELECT grouping(portfolio, team, demand_type)::INT AS rolled_up, portfolio, team, demand_type,
        {ADHERENCE_COUNTS}
    FROM scored WHERE case_id IS NOT NULL GROUP BY CUBE (portfolio, team, demand_type)
) WHERE allocated > 0"""

ROLLING_ADHERENCE = f"""{WITH_ARCHIVE},
counted AS (FROM scored WHERE case_id IS NOT NULL)
SELECT a.portfolio, a.plan_date,
    avg(b.hit::INT) FILTER (b.plan_date >= a.plan_date - 6) * 100 AS week_pct,
    avg(b.hit::INT) FILTER (b.plan_date >= date_trunc('month', a.plan_date)) * 100
        AS month_to_date_pct
FROM (SELECT DISTINCT portfolio, plan_date FROM counted) a
JOIN counted b ON a.portfolio = b.portfolio AND b.plan_date <= a.plan_date
GROUP BY a.portfolio, a.plan_date"""

PLAN_SLIPPAGE = f"""{WITH_ARCHIVE}
SELECT *, (closed_date - plan_date)::INT AS days_late FROM (
    SELECT row_seq, case_id, entry_ts, portfolio, plan_date, (
        SELECT min(closed_date) FROM closures b WHERE {REQUEST_JOIN_CONDITION} AND closed_date >= a.plan_date
    ) AS closed_date
    FROM work_plan a WHERE case_id IS NOT NULL AND row_seq IN (SELECT row_seq FROM scored)
)"""

UNPLANNED_CLOSURES = f"""{WITH_ARCHIVE}
SELECT a.case_id, a.entry_ts, a.filing_no, a.snapshot_date AS closed_date,
    max(b.plan_date) FILTER (b.plan_date < a.snapshot_date) AS previous_plan_date,
    min(b.plan_date) FILTER (b.plan_date > a.snapshot_date) AS next_plan_date
FROM closed_rows a LEFT JOIN work_plan b ON {REQUEST_JOIN_CONDITION} AND b.phase = 'Solicitação'
WHERE a.case_id IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (b.plan_date = a.snapshot_date) = 0"""

PLAN_BACKLOG_COVERAGE = f"""
WITH items AS (
    SELECT snapshot_date, {PORTFOLIO} AS portfolio, case_id, entry_ts, filing_no,
        coalesce(bool_or(due_date <= snapshot_date), false) AS due
    FROM backlog_history
    WHERE phase = 'Solicitação' AND case_id IS NOT NULL AND portfolio IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
)
SELECT snapshot_date, portfolio, count(*) AS open_items, count(*) FILTER (planned) AS planned_items,
    count(*) FILTER (due) AS due_items, count(*) FILTER (due AND NOT planned) AS due_unplanned
FROM (
    SELECT *, EXISTS (
        FROM work_plan b
        WHERE {REQUEST_JOIN_CONDITION} AND b.phase = 'Solicitação' AND b.plan_date = a.snapshot_date
    ) AS planned FROM items a
) GROUP BY ALL"""

REPLANNING_STREAKS = f"""
WITH requests AS (
    FROM work_plan WHERE phase = 'Solicitação' AND case_id IS NOT NULL AND plan_date <= {DAY}
),
starts AS (
    FROM requests a WHERE NOT EXISTS (
        FROM requests b WHERE {REQUEST_JOIN_CONDITION} AND a.plan_date - b.plan_date BETWEEN 1 AND 3
    )
)
SELECT case_id, entry_ts, first_date, max(plan_date) AS last_date,
    count(DISTINCT plan_date) AS times_planned, count(DISTINCT assignee) AS assignees
FROM (
    SELECT *, (
        SELECT max(plan_date) FROM starts b WHERE {REQUEST_JOIN_CONDITION} AND b.plan_date <= a.plan_date
    ) AS first_date FROM requests a
) GROUP BY ALL HAVING times_planned > 1"""
