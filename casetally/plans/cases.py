"""Case-level queries: registry lookups, case hierarchies and linked cases."""

from pyspark.sql import DataFrame, SparkSession

from casetally.operators import cases
from casetally.sources.tables import read_table, read_tables


def registry_entries(
    spark: SparkSession, folder: str, entry_date: str = cases.REGISTRY_ENTRY_DATE
) -> DataFrame:
    """Return the registry rows for the given entry date."""
    return cases.filter_registry_entries(
        read_table(spark, folder, "case_registry"), entry_date
    )


def registry_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each open case is registered exactly once and with a matching portfolio."""
    backlog_df, registry_df = read_tables(
        spark, folder, "backlog_curr", "case_registry"
    )
    return cases.reconcile_registry(backlog_df, registry_df)


def case_family_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Find each registered case's root case and count the open requests in that hierarchy."""
    return cases.find_root_cases(
        *read_tables(spark, folder, "case_registry", "backlog_curr")
    )


def linked_case_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group cases connected by shared filing numbers so they can be planned together."""
    return cases.group_linked_cases(read_table(spark, folder, "backlog_history"))
