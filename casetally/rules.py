"""Back-office business rules: business keys, labels and alias mappings."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

# Business key of a backlog item. Uniqueness is not enforced, and any column can be null.
ITEM_KEY = ("case_id", "entry_ts", "filing_no")
# Join key for the plan and the follow-up lists, which have no filing number.
REQUEST_KEY = ("case_id", "entry_ts")
# Deduplication key for plan rows.
PLAN_SLOT_KEY = ("case_id", "request_type", "plan_date", "entry_ts", "assignee")

# Portfolios that are combined for reporting.
PORTFOLIO_ALIASES = {
    "ASSUNTOS CORPORATIVOS": "Acorp e Grandes Causas",
    "Grandes Causas": "Acorp e Grandes Causas",
}
# Planned phases that have a different name in the ledger.
PHASE_ALIASES = {"Finalizado": "Follow Up"}
# Portfolios that receive a daily extract, mapped to the extract's fixed output name.
EXTRACT_NAMES = {
    "PRESTAÇÃO DE CONTAS": "prestacao_de_contas",
    "PLANOS ECONOMICOS": "planos_economicos",
}


@dataclass(frozen=True)
class Rules:
    """Business labels used by the jobs. All comparisons are exact matches."""

    request_phase: str = "Solicitação"
    finished_phase: str = "Finalizado"
    follow_up_stage: str = "Follow Up"
    closed_status: str = "Baixado"
    open_status: str = "nao baixado"
    portfolio_aliases: Mapping[str, str] = field(default_factory=PORTFOLIO_ALIASES.copy)
    phase_aliases: Mapping[str, str] = field(default_factory=PHASE_ALIASES.copy)
    extract_names: Mapping[str, str] = field(default_factory=EXTRACT_NAMES.copy)

    def is_request(self, column: str = "phase") -> Column:
        """Return a predicate for the request phase. It is never null, so it is safe to negate."""
        return col(column).eqNullSafe(self.request_phase)

    def case_requests(self, df: DataFrame) -> DataFrame:
        """Filter to rows in the request phase with a non-null ``case_id``."""
        return df.filter(self.is_request() & isnotnull("case_id"))

    def merge_portfolios(self, df: DataFrame) -> DataFrame:
        """Map each portfolio to its reporting name."""
        return _recode(df, "portfolio", self.portfolio_aliases)

    def rename_phases(self, df: DataFrame) -> DataFrame:
        """Map each planned phase to the ledger stage that completes it."""
        return _recode(df, "phase", self.phase_aliases)


def _recode(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    return df.replace(dict(mapping), subset=[column]) if mapping else df


DEFAULT_RULES = Rules()
