"""DuckDB SQL equivalents of the queries in ``plans.daily``."""

from casetally.plans.common_sql import (
    CLOSURE_FIELDS,
    DAY,
    PERCENTAGE,
    PORTFOLIO,
    ITEM_JOIN_CONDITION,
    REQUEST_JOIN_CONDITION,
    WITH_DAY,
)

_WITH_VOLUMES = f"""{WITH_DAY},
by_case AS (
    SELECT portfolio, phase, plan_date, count(case_id) AS allocated, count(closed_case_id) AS closed
    FROM statuses WHERE portfolio IS NOT NULL GROUP BY ALL
),
planned AS (
    SELECT portfolio, phase, plan_date, count(case_id) AS allocated FROM recoded
    WHERE portfolio IS NOT NULL AND phase IS NOT NULL AND plan_date <= {DAY} GROUP BY ALL
),
done AS (
    SELECT {PORTFOLIO} AS portfolio, stage, closed_date, count(case_id) AS closed FROM ledger
    WHERE portfolio IS NOT NULL GROUP BY ALL
),
by_ratio AS (
    SELECT a.*, b.closed FROM planned a LEFT JOIN done b
    ON a.portfolio = b.portfolio AND a.phase = b.stage AND a.plan_date = b.closed_date
),
by_volume AS (
    SELECT a.*, b.closed FROM planned a LEFT JOIN done b
    ON a.portfolio = b.portfolio AND a.phase = b.stage AND a.plan_date = b.closed_date
        AND a.allocated = b.closed
)"""
_SUMS = (
    "sum(allocated)::BIGINT AS allocated, coalesce(sum(closed), 0)::BIGINT AS closed"
)
_MONTH = "CASE month(plan_date) WHEN 1 THEN 'JAN' ELSE month(plan_date)::VARCHAR END AS period"


def _build_report_sql(counts_sql: str) -> str:
    return f"""{_WITH_VOLUMES}
    SELECT *, {PERCENTAGE} AS adherence_pct,
        coalesce(adherence_pct::VARCHAR, 'nan') || '%' AS adherence
    FROM ({counts_sql})"""


def _build_rollup_sql(daily_cte: str, *period_exprs: str) -> str:
    group_keys = ", ".join(["portfolio", "phase", *period_exprs])
    return _build_report_sql(
        f"SELECT {group_keys}, {_SUMS} FROM {daily_cte} GROUP BY ALL"
    )


REQUEST_CLOSURES = f"{WITH_DAY} FROM closures"

REQUEST_CLOSURES_ONCE = f"""
SELECT {CLOSURE_FIELDS}, {DAY} AS closed_date FROM backlog_prev a
WHERE phase = 'Solicitação'
    AND NOT EXISTS (FROM backlog_curr b WHERE {ITEM_JOIN_CONDITION} AND b.phase = 'Solicitação')"""

CLOSURE_LEDGER = f"{WITH_DAY} FROM ledger"

NORMALIZED_PLAN = f"{WITH_DAY} FROM recoded WHERE plan_date <= {DAY}"

MATCHED_PLAN = f"{WITH_DAY} FROM matched"

PLAN_STATUS = f"""{WITH_DAY}
SELECT *, row_number() OVER (
    ORDER BY plan_date, portfolio NULLS LAST, due_date NULLS LAST, row_seq
) AS line_no
FROM statuses"""

PORTFOLIO_EXTRACTS = f"""{WITH_DAY}
FROM statuses WHERE plan_date = {DAY} AND portfolio IN ('PRESTAÇÃO DE CONTAS', 'PLANOS ECONOMICOS')
"""

PLANNED_VOLUME = f"{_WITH_VOLUMES} FROM planned"

CLOSED_VOLUME = f"""{_WITH_VOLUMES}
SELECT *, row_number() OVER (ORDER BY portfolio, stage DESC) AS line_no FROM done"""

PLAN_ADHERENCE_DAILY = _build_report_sql("FROM by_case")
PLAN_ADHERENCE_MONTHLY = _build_rollup_sql("by_case", _MONTH)
PLAN_ADHERENCE_YEARLY = _build_rollup_sql(
    "by_case", "year(plan_date)::INT AS plan_year"
)
PRODUCTION_ADHERENCE_DAILY = _build_report_sql("FROM by_volume")
PRODUCTION_ADHERENCE_MONTHLY = _build_rollup_sql("by_volume", _MONTH)
PRODUCTION_ADHERENCE_TOTAL = _build_rollup_sql("by_volume")
PRODUCTION_RATIO_DAILY = _build_report_sql("FROM by_ratio")

DAILY_REPORT_RUN = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, portfolio, phase, {period}::VARCHAR AS period, allocated, closed,
    adherence FROM ({statement})"""
    for name, period, statement in [
        ("plan_adherence_daily", "plan_date", PLAN_ADHERENCE_DAILY),
        ("plan_adherence_monthly", "period", PLAN_ADHERENCE_MONTHLY),
        ("plan_adherence_yearly", "plan_year", PLAN_ADHERENCE_YEARLY),
        ("production_adherence_daily", "plan_date", PRODUCTION_ADHERENCE_DAILY),
        ("production_adherence_monthly", "period", PRODUCTION_ADHERENCE_MONTHLY),
        ("production_adherence_total", "'TOTAL'", PRODUCTION_ADHERENCE_TOTAL),
    ]
)

MISSED_PLAN_REASONS = f"""{WITH_DAY}
SELECT row_seq, case_id, entry_ts, portfolio, assignee, CASE
    WHEN NOT EXISTS (FROM backlog_prev b WHERE b.case_id = a.case_id) THEN 'not_in_backlog'
    WHEN NOT EXISTS (FROM backlog_prev b WHERE {REQUEST_JOIN_CONDITION}) THEN 'entry_mismatch'
    WHEN NOT EXISTS (FROM backlog_prev b WHERE {REQUEST_JOIN_CONDITION} AND b.phase = 'Solicitação')
        THEN 'other_phase'
    WHEN NOT EXISTS (
        FROM backlog_curr b WHERE {REQUEST_JOIN_CONDITION} AND b.assignee IS NOT DISTINCT FROM a.assignee
    ) THEN 'reassigned'
    ELSE 'still_open' END AS reason
FROM work_plan a WHERE case_id IS NOT NULL AND row_seq IN (
    SELECT row_seq FROM statuses WHERE plan_date = {DAY} AND closed_case_id IS NULL
)"""

ADHERENCE_GAP_BRIDGE = f"""{WITH_DAY},
raw AS (FROM recoded WHERE plan_date = {DAY} AND phase = 'Solicitação' AND case_id IS NOT NULL),
deduplicated AS (FROM statuses WHERE plan_date = {DAY} AND case_id IS NOT NULL),
done AS (
    SELECT {PORTFOLIO} AS portfolio, EXISTS (FROM deduplicated b WHERE {REQUEST_JOIN_CONDITION}) AS planned
    FROM closures a WHERE case_id IS NOT NULL
)
SELECT portfolio,
    (SELECT count(*) FROM raw WHERE portfolio = p.portfolio) AS plan_rows,
    (SELECT count(*) FROM deduplicated WHERE portfolio = p.portfolio) AS kept_rows,
    (SELECT count(closed_case_id) FROM deduplicated WHERE portfolio = p.portfolio) AS kept_closed,
    (SELECT count(*) FROM done WHERE portfolio = p.portfolio) AS closures,
    (SELECT count(*) FROM done WHERE portfolio = p.portfolio AND NOT planned) AS unplanned
FROM (SELECT portfolio FROM raw UNION SELECT portfolio FROM done) p WHERE portfolio IS NOT NULL"""
