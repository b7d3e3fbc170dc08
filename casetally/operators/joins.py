"""Null-safe join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, lit


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping one copy of the join keys.

    Callers reduce ``right`` to one row per key, so the join never fans out and only ``left`` can
    have a hot key. Spark reshuffles both sides for null-safe keys, even after an aggregation on
    the same columns. That plan shape lets adaptive query execution split a skewed partition
    across tasks, so use this join for skewed keys as well.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_match_flag(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's keys exist in ``lookup``."""
    lookup_keys = lookup.select(*keys).distinct().withColumn(flag_col, lit(True))
    return null_safe_join(df, lookup_keys, keys).fillna({flag_col: False})


def with_event_dates(
    df: DataFrame, events: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add a ``dates`` array of the distinct ``date_col`` values of events matching the row's keys.

    Used for as-of lookups. Each array has at most one entry per calendar day, regardless of how
    many events share the key, and the join does not fan out.
    """
    return null_safe_join(
        df, events.groupBy(*keys).agg(collect_set(date_col).alias("dates")), keys
    )
