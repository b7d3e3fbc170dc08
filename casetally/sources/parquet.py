"""Idempotent Parquet sinks that overwrite a whole table or selected partitions."""

import re
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from casetally.session import run_concurrently
from casetally.sources import files


def overwrite_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    *,
    mark_success: bool = True,
) -> None:
    """Overwrite a whole table, ignoring the session's overwrite mode and _SUCCESS settings."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", mark_success
    )
    writer.parquet(path, partitionBy=partition_by)


def overwrite_table_unsorted(
    rows: DataFrame, path: str, column: str, values: Iterable[object]
) -> None:
    """Overwrite a whole table with one write for each of a few path-safe partition ``values``.

    A single write would make every task sort its rows by partition first, and decoded rows take
    many times more space than their source files.
    """
    empty_df = rows.limit(0)
    overwrite_table(empty_df, path, column, mark_success=False)
    for value in values:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        partition_df = rows.filter(rows[column].eqNullSafe(value)).drop(column)
        overwrite_table(partition_df, f"{path}/{column}={name}", mark_success=False)
    marker_writer = empty_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    marker_writer.parquet(path, mode="append", partitionBy=column)


def store(rows: DataFrame, folder: str, table: str) -> DataFrame:
    """Overwrite the table ``<folder>/<table>`` and read it back."""
    if not re.fullmatch(r"\w[\w. -]*", table):
        raise ValueError(
            f"{table!r} is no plain table name, so replacing it could hit other data"
        )
    path = f"{folder}/{table}"
    overwrite_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite several tables in a folder concurrently and read them back, keyed by name."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(store, df, folder, table) for table, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *writes)))


def overwrite_partitions(
    rows: DataFrame, root: str, column: str, values: Iterable[object]
) -> None:
    """Overwrite the partitions listed in ``values`` with ``rows``, in a single pass.

    Rebalancing spreads a large partition over many tasks and keeps a small one in one file.
    Dynamic partition overwrite skips partitions that receive no rows, so any that still contain
    an old file afterwards are overwritten with an empty table.
    """
    spark = rows.sparkSession
    files.make_folder(spark, root)
    existing_partitions = set(files.find(spark, root, f"{column}=*"))
    old_files = [
        path
        for folder in existing_partitions.intersection(
            f"{column}={value}" for value in values
        )
        for path in files.find(spark, root, f"{folder}/*.parquet", limit=1)
    ]
    writer = rows.hint("rebalance", column).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(root, mode="overwrite", partitionBy=column)
    for path in old_files:
        if files.exists(spark, f"{root}/{path}"):
            folder = f"{root}/{path.split('/')[0]}"
            overwrite_table(rows.drop(column).limit(0), folder, mark_success=False)
