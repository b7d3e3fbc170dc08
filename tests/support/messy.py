"""Small input tables dominated by nulls, duplicates, ties and boundary values.

All values are synthetic, including the malformed text and the corrupt files.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DAY = date(2021, 1, 29)
# More exports than fit in one bitmask, with a one-day gap and a three-day gap.
EXPORT_DAYS = [
    DAY - timedelta(days_ago)
    for days_ago in range(75, 0, -1)
    if days_ago not in (9, 30, 31, 32)
]

_VALUES = {
    "case_id": [None, -(2**63), -8, 0, 1, 2, 3, 2**63 - 1],
    # The first timestamp falls in a DST gap in the test session's time zone.
    "entry_ts": [
        None,
        datetime(2018, 11, 4, 0, 30),
        datetime(2019, 10, 15),
        datetime(2021, 1, 10, 23, 59, 59, 999_999),
    ],
    "filing_no": [None, None, "7", "007", ""],
    "portfolio": [
        None,
        "",
        "PLANOS ECONOMICOS",
        "PLANOS ECONOMICOS",
        " planos\u00a0 econômicos",
        "PRESTAÇÃO DE CONTAS",
        "ASSUNTOS CORPORATIVOS",
        "Grandes Causas",
        "A/B & <C>",
    ],
    "request_type": [None, "Extrato", "Cópia"],
    "demand_type": [None, "Rotina", "Urgente"],
    # The last two values sort in opposite orders by code point and by UTF-16 code unit.
    "phase": [
        *["Solicitação"] * 12,
        *["Finalizado"] * 3,
        None,
        "Solicitac\u0327a\u0303o",
        "Análise",
        "Follow Up",
        "Fo",
        "Triagem",
        "\uff5e",
        "\U0001f4ce",
    ],
    "team": [None, "Equipe 1", "Equipe 1", "Equipe 2"],
    "assignee": [None, "op1", "op2", "op3"],
    "due_date": [
        None,
        date(2020, 12, 1),
        date(2021, 1, 15),
        date(2021, 2, 3),
        date(9999, 12, 31),
    ],
    "channel": [None, "e-mail"],
    "note": [
        None,
        "",
        " a\r\nb\t",
        '<&"> \U0001f4ce',
        "_x0041_\x01\x00_x0042\x1f",
        "n" * 40_000,
    ],
    "summary": [None, "", " resumo é ", "s" * 40_000],
}


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
