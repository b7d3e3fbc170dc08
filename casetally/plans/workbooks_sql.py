"""DuckDB SQL for the expected results of reading back the ``plans.workbooks`` exports."""

from casetally.plans.common_sql import WITH_ARCHIVE
from casetally.plans.daily_sql import PORTFOLIO_EXTRACTS


def _cell_text_sql(*columns: str) -> str:
    return ", ".join(f"nullif(left({name}, 32767), '') AS {name}" for name in columns)


LEDGER_WORKBOOK_EXPORT = f"""{WITH_ARCHIVE}
SELECT * REPLACE (
    {_cell_text_sql("portfolio", "request_type", "phase", "team", "assignee", "channel", "note")},
    date_trunc('second', entry_ts) AS entry_ts, date_trunc('second', done_ts) AS done_ts
) FROM ledger"""

EXTRACT_WORKBOOK_EXPORT = f"""
SELECT portfolio,
    row_number() OVER (PARTITION BY portfolio ORDER BY due_date NULLS LAST, row_seq) AS line_no,
    case_id, nullif(request_type, '') AS request_type,
    nullif(demand_type, '') AS demand_type, phase,
    nullif(team, '') AS team, entry_ts, due_date, plan_date, nullif(assignee, '') AS assignee,
    closed_case_id, status
FROM ({PORTFOLIO_EXTRACTS})"""
