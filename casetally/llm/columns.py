"""Helpers for passing arbitrarily named input columns through an operator."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def wrap_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct and add ``working_cols`` alongside it."""
    aliased_cols = (expr.alias(name) for name, expr in working_cols.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def unwrap_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing fields of the same name."""
    passthrough_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )
