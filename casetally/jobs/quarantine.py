"""Split a work plan into valid and quarantined rows."""

from pyspark.sql import DataFrame

from casetally.operators.audits import with_plan_faults
from casetally.sources.parquet import overwrite_tables


def validate_plan(plan: DataFrame, output: str) -> DataFrame:
    """Overwrite ``clean_plan`` and ``plan_quarantine`` under ``output``; return the quarantined rows.

    Each row is written intact to exactly one table. Quarantined rows also include their ``faults``.
    """
    validated_plan = with_plan_faults(plan)
    tables = {
        "clean_plan": validated_plan.filter("faults IS NULL").drop("faults"),
        "plan_quarantine": validated_plan.filter("faults IS NOT NULL"),
    }
    return overwrite_tables(tables, output)["plan_quarantine"]
