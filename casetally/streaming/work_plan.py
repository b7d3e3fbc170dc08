"""Streaming upserts that keep the work plan deduplicated as new rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from casetally.operators.rows import union_by_name
from casetally.operators.work_plan import top_ranked_row, recode_plan
from casetally.rules import PLAN_SLOT_KEY
from casetally.sources.tables import PLAN_COLUMNS, build_schema_ddl
from casetally.sources.versioned import (
    VersionedTable,
    day_partition,
    collect_partitions,
)
from casetally.streaming.job import StreamJob

_COLUMNS = ("row_seq", *PLAN_COLUMNS)


class PlanUpsertStream(StreamJob):
    """Upserts the top-ranked row for each plan slot and counts the versions seen.

    The table is partitioned by plan date; each micro-batch overwrites only the affected partitions.
    """

    inputs = ("work_plan",)

    @property
    def plan(self) -> VersionedTable:
        return self.stored(
            "plan", f"{build_schema_ddl(_COLUMNS)}, versions_seen bigint"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return recode_plan(df, self.rules).withColumn("versions_seen", lit(1))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_expr = day_partition("plan_date")
        partitions = collect_partitions(batch_df, partition_expr)
        top_row = top_ranked_row(
            *(name for name in _COLUMNS if name not in PLAN_SLOT_KEY)
        )
        merged_df = (
            union_by_name(self.plan.read(partitions), batch_df)
            .groupBy(*PLAN_SLOT_KEY)
            .agg(top_row.alias("winner"), F.sum("versions_seen").alias("versions_seen"))
            .select("*", "winner.*")
            .select(*_COLUMNS, "versions_seen")
        )
        self.plan.replace_parts(
            batch_id,
            merged_df.hint("rebalance", "plan_date"),
            partition_expr,
            partitions,
        )

    def read(self) -> DataFrame:
        return self.plan.read()
