"""Tests for reading the registry over JDBC from an embedded in-memory database."""

from datetime import datetime
from uuid import uuid4

import pytest
from casetally.operators.cases import filter_registry_entries
from tests.support.frames import make_df, collect_csv_lines, collect_tuples

DERBY_OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
ROWS = [
    (-5, datetime(2019, 10, 15), " ação "),
    (1, datetime(2019, 10, 15, 3), None),
    (2, datetime(2019, 10, 14, 21), ""),
    (2**40, None, "far away"),
    (None, datetime(2020, 2, 29, 23, 59, 59, 123_456), "no id"),
]


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory) -> str:
    """Return the URL of a database seeded with plain SQL, so Spark write bugs cannot mask read bugs."""
    log_path = tmp_path_factory.mktemp("database") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    jdbc_url = f"jdbc:derby:memory:registry_{uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        f"{jdbc_url};create=true"
    )
    statement = connection.createStatement()
    columns = '("registry_id" BIGINT, "Data Entrada" TIMESTAMP, "summary" VARCHAR(50))'
    statement.execute(f'CREATE TABLE "BASE CND" {columns}')
    statement.execute(f'CREATE TABLE "no ""rows""" {columns}')
    statement.execute(
        'CREATE TABLE "texts" ("registry_id" BIGINT, "Data Entrada" VARCHAR(20))'
    )
    statement.execute(
        """INSERT INTO "texts" VALUES (1, '15/10/2019'), (2, '16/10/2019')"""
    )
    for registry_id, *fields in ROWS:
        values = [
            registry_id,
            *(field if field is None else f"'{field}'" for field in fields),
        ]
        values_sql = ", ".join(
            "NULL" if value is None else str(value) for value in values
        )
        statement.execute(f'INSERT INTO "BASE CND" VALUES ({values_sql})')
    connection.close()
    return jdbc_url


def test_string_entry_date_uses_string_comparison(spark):
    registry_df = make_df(spark, "registry_id,entered\n1,15/10/2019\n2,2019-10-15")
    assert collect_csv_lines(
        filter_registry_entries(registry_df, column="entered"), "registry_id"
    ) == ["1"]
