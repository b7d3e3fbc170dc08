"""Helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from casetally.sources.tables import COLUMN_TYPES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
_PARSERS = {
    "bigint": int,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def arrow_table(rows: Iterable[Mapping], columns: Iterable[str]) -> pa.Table:
    """Build an Arrow table using ``COLUMN_TYPES``; unknown columns default to string."""
    schema = pa.schema(
        {name: _ARROW_TYPES[COLUMN_TYPES.get(name, "string")] for name in columns}
    )
    return pa.Table.from_pylist(list(rows), schema)


def parse_csv(text: str) -> pa.Table:
    """Parse CSV text with a header row, treating empty fields as null."""
    columns, *lines = (line.strip().split(",") for line in text.strip().splitlines())
    parsers = [_PARSERS.get(COLUMN_TYPES.get(name), str) for name in columns]
    rows = (
        {
            name: parse(field)
            for name, parse, field in zip(columns, parsers, line)
            if field
        }
        for line in lines
    )
    return arrow_table(rows, columns)


def make_df(spark: SparkSession, data: str | pa.Table) -> DataFrame:
    table = parse_csv(data) if isinstance(data, str) else data
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(rows, key=sort_key)


def collect_csv_lines(df: DataFrame, *columns: str) -> list[str]:
    """Collect rows as sorted CSV lines, rendering nulls as empty fields."""
    rows = collect_tuples(df, *columns)
    return sorted(
        ",".join("" if value is None else str(value) for value in row) for row in rows
    )


def expected_lines(text: str) -> list[str]:
    return sorted(line.strip() for line in text.strip().splitlines())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def list_parquet_files(directory: str) -> set[str]:
    """Recursively list Parquet files as relative paths. Spark never reuses a file name."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
