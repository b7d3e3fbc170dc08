"""Tests for the ledger, versioned tables, scratch storage and the plan quarantine."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error
from casetally.session import run_concurrently
from casetally.sources.ledger import Ledger
from casetally.sources.parquet import store
from casetally.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    stored_step,
)
from casetally.sources.tables import read_table
from casetally.sources.versioned import VersionedTable
from tests.support.frames import (
    list_parquet_files,
    make_df,
    collect_csv_lines,
    settings,
    collect_tuples,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2021, 1, day) for day in (25, 26, 27))


@pytest.fixture(params=["static", "dynamic"])
def ledger(request, spark, output):
    """Yield a ledger with three daily partitions, once per partition overwrite mode."""
    df = make_df(spark, f"case_id,closed_date\n1,{MONDAY}\n2,{TUESDAY}\n3,{WEDNESDAY}")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": request.param}):
        populated_ledger = Ledger(spark, output)
        populated_ledger.replace_days(df, [MONDAY, TUESDAY, WEDNESDAY])
        yield populated_ledger


def test_replace_day_preserves_other_partitions(spark, ledger):
    wednesday_files = {
        name for name in list_parquet_files(ledger.root) if str(WEDNESDAY) in name
    }
    ledger.replace_day(make_df(spark, "case_id,note\n7,corrected"), MONDAY)
    ledger.replace_day(make_df(spark, "case_id"), TUESDAY)
    assert collect_csv_lines(ledger.read_all_columns(), "case_id", "note") == [
        "3,",
        "7,corrected",
    ]
    assert wednesday_files < list_parquet_files(ledger.root)
    assert ledger.finished_days() == {MONDAY, TUESDAY}


def test_replace_days_clears_partitions_without_new_rows(spark, ledger):
    ledger.replace_days(
        make_df(spark, f"case_id,closed_date\n7,{MONDAY}"), [MONDAY, TUESDAY]
    )
    assert collect_csv_lines(ledger.read(), "case_id", "closed_date") == [
        f"3,{WEDNESDAY}",
        f"7,{MONDAY}",
    ]
    assert ledger.finished_days() == set()


@pytest.mark.parametrize("name", ["", "..", "a/../..", "*"])
def test_store_rejects_invalid_table_names(spark, output, name):
    with pytest.raises(ValueError, match="no plain table name"):
        store(spark.range(1), output, name)


@pytest.fixture
def table(spark, output) -> VersionedTable:
    versioned_table = VersionedTable(spark, output, "team string, case_id bigint")
    assert collect_csv_lines(versioned_table.read()) == []
    versioned_table.replace_parts(
        9, make_df(spark, "team,case_id\na,1\nb,2\nc,3"), col("team")
    )
    return versioned_table


def test_replace_parts_overwrites_or_clears_only_target_partitions(spark, table):
    table.replace_parts(
        10, make_df(spark, "team,case_id\na,4"), col("team"), ["a", "b"]
    )
    assert collect_csv_lines(table.read()) == ["a,4", "c,3"]
    assert collect_csv_lines(table.read(["b", "unknown"])) == []
    superseded_paths = [f"{table.root}/version=9/part={name}" for name in "ab"]
    assert table.superseded_folders() == superseded_paths


def test_append_skips_committed_version(spark, table):
    table.append(9, make_df(spark, "team,case_id\nz,9"))
    assert collect_csv_lines(table.read()) == ["a,1", "b,2", "c,3"]


def test_appended_partitions_are_periodically_compacted(spark, output):
    log_table = VersionedTable(spark, output, "id bigint")
    for version in range(10):
        log_table.append(version, spark.range(version, version + 1))
    assert log_table.parts() == ["added-0-8", "added-0-9", "added-1-7"]
    assert collect_tuples(log_table.read()) == [(row_id,) for row_id in range(10)]


def test_uncommitted_version_is_invisible_and_can_be_retried(spark, table):
    update_df = make_df(spark, "team,case_id\na,4")
    with pytest.raises(SparkRuntimeException):
        table.replace_parts(10, update_df, raise_error("stopped").cast("string"))
    update_df.write.parquet(f"{table.root}/version=10/part=b")
    assert collect_csv_lines(table.read()) == ["a,1", "b,2", "c,3"]

    table.replace_parts(10, update_df, col("team"))
    assert collect_csv_lines(table.read()) == ["a,4", "b,2", "c,3"]


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    context = session.sparkContext
    context.configure_mock(master=master, applicationId="app-1")
    context.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_use_shared_checkpoint_dir():
    session = mock_session("yarn", "hdfs:///shared/")
    first = new_scratch_path(session, "step")
    second = new_scratch_path(session, "step")
    assert first.startswith("hdfs:///shared/casetally/app-1/step-") and first != second


def test_checkpoint_dir_is_required_outside_local_mode(monkeypatch):
    monkeypatch.setenv("CASETALLY_SCRATCH_DIR", "/own")
    assert new_scratch_path(mock_session("local[2]", None), "step").startswith(
        "/own/casetally/"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_scratch_path(mock_session(master, None), "step")


def test_stored_step_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    @stored_step
    def double_ids(df):
        intermediate_dfs.append(materialize(df, "halfway"))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert collect_tuples(double_ids(spark.range(2))) == [(0,), (2,)]
    assert not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).exists()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_table_dir() -> Path:
        return Path(
            urlparse(materialize(spark.range(1), "step").inputFiles()[0]).path
        ).parent

    existing_dir = create_scratch_table_dir()
    with scratch_scope(spark):
        scoped_dirs = [
            create_scratch_table_dir(),
            *run_concurrently(spark, create_scratch_table_dir),
        ]
        assert all(path.exists() for path in scoped_dirs)
    assert existing_dir.exists() and not any(path.exists() for path in scoped_dirs)
