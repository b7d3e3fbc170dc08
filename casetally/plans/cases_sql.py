"""DuckDB SQL equivalents of the queries in ``plans.cases``."""

from casetally.plans.common_sql import PORTFOLIO

REGISTRY_ENTRIES = "FROM case_registry WHERE entry_ts = TIMESTAMP '2019-10-15 00:00:00'"

REGISTRY_RECONCILIATION = f"""
WITH backlog AS (SELECT case_id, {PORTFOLIO} AS portfolio FROM backlog_curr),
latest AS (
    SELECT case_id, registry_id, {PORTFOLIO} AS registry_portfolio,
        count(*) OVER (PARTITION BY case_id) AS n
    FROM case_registry QUALIFY registry_id = max(registry_id) OVER (PARTITION BY case_id)
)
SELECT case_id, count(*) AS backlog_rows, coalesce(n, 0) AS registry_rows, registry_id,
    registry_portfolio,
    CASE WHEN n IS NULL THEN 'unregistered'
        WHEN bool_or(portfolio != registry_portfolio) THEN 'portfolio_differs'
        WHEN n > 1 THEN 'registered_twice' ELSE 'ok' END AS status
FROM backlog LEFT JOIN latest USING (case_id) WHERE case_id IS NOT NULL
GROUP BY case_id, n, registry_id, registry_portfolio"""

CASE_FAMILY_ROOTS = """
WITH RECURSIVE parents AS (
    SELECT case_id, parent_case_id AS parent FROM case_registry WHERE case_id IS NOT NULL
    QUALIFY registry_id = max(registry_id) OVER (PARTITION BY case_id)
),
descent AS (
    SELECT case_id, coalesce(parent, case_id) AS root_case_id, (parent IS NOT NULL)::INT AS depth
    FROM parents WHERE parent IS NULL OR parent NOT IN (SELECT case_id FROM parents)
    UNION ALL
    SELECT p.case_id, d.root_case_id, d.depth + 1
    FROM descent d JOIN parents p ON p.parent = d.case_id
),
totals AS (
    SELECT root_case_id, count(*) FILTER (phase = 'Solicitação') AS family_requests
    FROM descent LEFT JOIN backlog_curr USING (case_id) GROUP BY ALL
)
SELECT case_id, root_case_id, depth, family_requests
FROM parents LEFT JOIN descent USING (case_id) LEFT JOIN totals USING (root_case_id)"""

LINKED_CASE_GROUPS = """
WITH RECURSIVE filings AS (
    SELECT DISTINCT case_id, filing_no FROM backlog_history WHERE case_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.case_id AS source, b.case_id AS target
    FROM filings a JOIN filings b USING (filing_no)
),
reach AS (
    SELECT case_id, case_id AS origin FROM filings
    UNION
    SELECT target, origin FROM reach JOIN links ON source = case_id WHERE origin < target
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_cases
FROM (SELECT case_id, min(origin) AS group_id FROM reach GROUP BY ALL)"""
