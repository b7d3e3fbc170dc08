"""Tests for the physical plan properties that jobs rely on to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from casetally.operators import adherence, closures, work_plan
from casetally.operators.joins import with_match_flag
from casetally.plans import backlog, cases, daily, history
from casetally.sources.tables import COLUMN_TYPES, TABLE_SCHEMAS, read_table
from tests.support.frames import get_executed_plan, settings, collect_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize(
    "query",
    [
        daily.request_closures,
        daily.matched_plan,
        daily.plan_adherence_monthly,
        daily.production_adherence_total,
        history.rolling_adherence,
        history.plan_slippage,
        history.plan_backlog_coverage,
        backlog.phase_transitions,
        backlog.closure_lead_times,
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_tables, query
):
    with settings(spark, NO_BROADCAST_CONF):
        physical_plan = (
            query(spark, sample_tables)._jdf.queryExecution().executedPlan().toString()
        )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", physical_plan
    )
    assert "remark" not in physical_plan


def test_filters_are_pushed_down_to_scans(spark, sample_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        adherence_plan = get_executed_plan(
            daily.production_adherence_daily(spark, sample_tables)
        )
        registry_plan = get_executed_plan(cases.registry_entries(spark, sample_tables))
    assert "LessThanOrEqual(plan_date,2021-01-29)" in adherence_plan
    assert "EqualNullSafe(phase,Solicitação)" in adherence_plan
    assert "EqualTo(entry_ts,2019-10-15T00:00)" in registry_plan


def test_partially_deduplicates_before_shuffle(spark, sample_tables):
    deduplicated_df = work_plan.deduplicate_plan(
        read_table(spark, sample_tables, "work_plan")
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(deduplicated_df))


def test_hot_join_key_is_split_across_tasks(spark):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "sha2(string(id), 256) AS payload"
    )
    with settings(spark, NO_BROADCAST_CONF | TINY_PARTITION_CONF):
        flagged_df = with_match_flag(
            df, df.filter("key IS NULL OR key = 1"), ["key"], "found"
        )
        match_count_df = flagged_df.agg(
            count_if("found").alias("found"), F.max("payload")
        )
        assert "skew=true" in get_executed_plan(match_count_df)
        assert collect_tuples(match_count_df, "found") == [(30_001,)]


def test_duplicate_counts_are_multiplied_without_join_explosion(spark):
    def build_snapshot(phase: str):
        values = {"case_id": 1, "portfolio": "P", "phase": phase}
        columns = TABLE_SCHEMAS["backlog_prev"].columns
        return spark.range(200_000).withColumns(
            {name: lit(values.get(name)).cast(COLUMN_TYPES[name]) for name in columns}
        )

    counts_df = closures.tally_closures(
        build_snapshot("Solicitação"), build_snapshot("Análise"), date(2021, 1, 29)
    )
    assert collect_tuples(adherence.closed_volume(counts_df), "closed") == [
        (200_000**2,)
    ]
