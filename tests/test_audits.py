"""Tests for input audits with irregular schemas, nulls and skewed keys."""

import pytest

from casetally.operators import audits
from casetally.operators.rows import has_hot_key
from casetally.rules import PLAN_SLOT_KEY
from tests.support.frames import (
    expected_lines,
    make_df,
    collect_csv_lines,
    settings,
    collect_tuples,
)
from tests.support.tasks import collect_task_metrics

SMALL_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_profiles_only_columns_present_in_each_table(spark):
    tables = {
        "some": make_df(spark, "case_id,note\n1,a\n1,b\n,c\n2,d"),
        "none": make_df(spark, "note\na"),
    }
    assert collect_csv_lines(audits.profile_inputs(tables)) == ["some,case_id,4,1,2,2"]


def test_finds_label_variants_across_tables_with_different_schemas(spark):
    tables = [
        make_df(spark, "phase,portfolio,due_date\nAnálise,,2021-01-01\nAnálise,,"),
        make_df(spark, "phase\nanalise").selectExpr("phase", "array(1) AS due_date"),
    ]
    assert collect_csv_lines(audits.find_label_variants(tables)) == [
        "phase,analise,Análise,1,2"
    ]


def build_large_plan(spark, case_id_expr: str):
    """Build 60,000 plan rows whose slot keys vary only by ``case_id_expr``, a SQL expression on ``id``."""
    plan_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS row_seq",
        f"{case_id_expr} AS case_id",
        "string(NULL) AS request_type",
        "DATE '2021-01-29' AS plan_date",
        "CAST(NULL AS timestamp_ntz) AS entry_ts",
        "string(NULL) AS assignee",
        "'Solicitação' AS phase",
        "date(NULL) AS due_date",
    )
    # Checkpoint to prevent constant folding, so the optimizer treats this like a stored table.
    return plan_df.localCheckpoint()


def test_duplicate_audit_shuffles_plan_rows_once(spark, tmp_path):
    plan_df = build_large_plan(spark, "id % 59000")
    results = []
    with settings(spark, SMALL_PARTITION_CONF):
        tasks = collect_task_metrics(
            spark,
            tmp_path / "log",
            lambda: results.append(audits.find_dropped_duplicates(plan_df).toArrow()),
        )
    assert collect_tuples(*results, "row_seq", "kept_row_seq") == [
        (59_000 + i, i) for i in range(1000)
    ]
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 90_000
    )


def test_hot_plan_slot_key_is_split_across_tasks(spark, tmp_path):
    plan_df = build_large_plan(spark, "if(id % 2 = 0, NULL, id)")
    results = []
    with settings(spark, SMALL_PARTITION_CONF):
        tasks = collect_task_metrics(
            spark,
            tmp_path / "log",
            lambda: results.append(audits.find_dropped_duplicates(plan_df).toArrow()),
        )
    assert collect_tuples(*results, "row_seq", "kept_row_seq") == [
        (i, 0) for i in range(2, 60_000, 2)
    ]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 15_000
    )


@pytest.mark.parametrize("hot", [False, True])
def test_null_and_duplicate_handling_is_independent_of_key_skew(spark, hot):
    edge_cases_df = make_df(
        spark,
        """
        row_seq,case_id,phase,due_date,request_type,plan_date,entry_ts,assignee
        1,,,2021-01-01
        2,,Solicitação,2021-01-01
        3,,Triagem
        4,7,Solicitação
        5,7,Solicitação,2021-01-02
        5,7,Solicitação,2021-01-02
        6,7,Solicitação,2021-01-02
        6,7,Solicitação,2021-01-02
        7,8
        8,8
        9,9,Análise
        9,9,Análise
        """,
    )
    plan_df = (
        edge_cases_df
        if hot
        else edge_cases_df.unionByName(build_large_plan(spark, "id"))
    )
    assert collect_tuples(
        edge_cases_df.select(has_hot_key(plan_df, PLAN_SLOT_KEY)).distinct()
    ) == [(hot,)]
    assert collect_csv_lines(audits.find_dropped_duplicates(plan_df)) == expected_lines(
        """
        1,,,3,phase,False
        2,,,3,phase,True
        4,7,,5,due_date,False
        6,7,,5,row_seq,False
        6,7,,5,row_seq,False
        8,8,,7,row_seq,False
        """
    )
    assert audits.find_dropped_duplicates(plan_df.limit(0)).isEmpty()
