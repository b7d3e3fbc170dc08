"""Shared DuckDB SQL fragments, written to follow the definitions literally rather than for speed."""

REQUEST_JOIN_CONDITION = "a.case_id IS NOT DISTINCT FROM b.case_id AND a.entry_ts IS NOT DISTINCT FROM b.entry_ts"
ITEM_JOIN_CONDITION = (
    f"{REQUEST_JOIN_CONDITION} AND a.filing_no IS NOT DISTINCT FROM b.filing_no"
)

PORTFOLIO = """CASE WHEN portfolio IN ('ASSUNTOS CORPORATIVOS', 'Grandes Causas')
    THEN 'Acorp e Grandes Causas' ELSE portfolio END"""
PHASE = "CASE WHEN phase = 'Finalizado' THEN 'Follow Up' ELSE phase END"
DAY = "DATE '2021-01-29'"
PERCENTAGE = "(closed / nullif(allocated, 0)) * 100"

PLAN_FIELDS = """case_id, portfolio, request_type, demand_type, phase, team, entry_ts, due_date,
    plan_date, assignee"""
CLOSURE_FIELDS = """a.case_id, a.portfolio, a.request_type, a.phase, a.team, a.entry_ts, a.due_date,
    a.assignee, 'Solicitação' AS stage"""
SLOT_PARTITION = "PARTITION BY case_id, request_type, plan_date, entry_ts, assignee"
PLAN_DEDUP_WINDOW = (
    f"{SLOT_PARTITION} ORDER BY phase DESC NULLS LAST, due_date NULLS LAST, row_seq"
)
ASSIGNMENT_ORDER = (
    "phase DESC NULLS LAST, assignee DESC NULLS LAST, team DESC NULLS LAST"
)

_PLAN_CTES = f"""
recoded AS (
    SELECT * REPLACE ({PORTFOLIO} AS portfolio, {PHASE} AS phase)
    FROM (SELECT row_seq, {PLAN_FIELDS} FROM work_plan)
),
kept AS (SELECT * FROM recoded QUALIFY row_number() OVER ({PLAN_DEDUP_WINDOW}) = 1)"""

# CTEs for the plan day's ledger and the plan rows matched against it.
WITH_DAY = f"""
WITH {_PLAN_CTES},
closures AS (
    SELECT {CLOSURE_FIELDS}, {DAY} AS closed_date
    FROM backlog_prev a LEFT JOIN backlog_curr b ON {ITEM_JOIN_CONDITION}
    WHERE a.phase = 'Solicitação' AND b.phase IS DISTINCT FROM 'Solicitação'
),
ledger AS (
    SELECT * FROM closures
    UNION ALL BY NAME SELECT *, 'Follow Up' AS stage, {DAY} AS closed_date FROM follow_ups
),
matched AS (
    SELECT a.*, CASE WHEN EXISTS (
        FROM ledger b WHERE {REQUEST_JOIN_CONDITION} AND b.stage = a.phase AND b.closed_date = a.plan_date
    ) THEN a.case_id END AS closed_case_id
    FROM kept a WHERE plan_date <= {DAY}
),
statuses AS (
    SELECT *, CASE WHEN closed_case_id >= 0 THEN 'Baixado' ELSE 'nao baixado' END AS status
    FROM matched WHERE phase = 'Solicitação'
)"""

# CTEs for the ledger of all archived days and the requests planned for those days.
WITH_ARCHIVE = f"""
WITH {_PLAN_CTES},
calendar AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM backlog_history)
),
outcome_days AS (SELECT snapshot_date FROM calendar WHERE next_date IS NOT NULL),
listings AS (SELECT * FROM backlog_history JOIN calendar USING (snapshot_date)),
closed_rows AS (
    SELECT a.* FROM listings a
    LEFT JOIN backlog_history b ON {ITEM_JOIN_CONDITION} AND b.snapshot_date = a.next_date
    WHERE a.phase = 'Solicitação' AND a.next_date IS NOT NULL
        AND b.phase IS DISTINCT FROM 'Solicitação'
),
closures AS (SELECT {CLOSURE_FIELDS}, snapshot_date AS closed_date FROM closed_rows a),
case_closures AS (
    SELECT * REPLACE ({PORTFOLIO} AS portfolio) FROM closures
    WHERE case_id IS NOT NULL AND portfolio IS NOT NULL
),
ledger AS (
    SELECT * FROM closures UNION ALL BY NAME
    SELECT * EXCLUDE (file_day), 'Follow Up' AS stage, file_day AS closed_date
    FROM follow_up_history
),
scored AS (
    SELECT a.*, a.case_id IS NOT NULL AND EXISTS (
        FROM closures b WHERE {REQUEST_JOIN_CONDITION} AND b.closed_date = a.plan_date
    ) AS hit
    FROM kept a WHERE phase = 'Solicitação' AND plan_date IN (FROM outcome_days)
)"""
ADHERENCE_COUNTS = "count(case_id) AS allocated, count(*) FILTER (hit) AS closed"
