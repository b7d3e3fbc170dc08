"""Streaming jobs that process follow-up lists as they are filed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    when,
)

from casetally.functions.dates import is_in_dates, truncate_to_hour
from casetally.operators.adherence import with_adherence_pct
from casetally.operators.archive import distinct_days
from casetally.operators.joins import null_safe_join
from casetally.operators.rows import union_by_name
from casetally.operators.work_plan import get_planned_follow_ups
from casetally.rules import DEFAULT_RULES, REQUEST_KEY, Rules
from casetally.sources.tables import TABLE_SCHEMAS, build_schema_ddl
from casetally.sources.versioned import (
    VersionedTable,
    day_partition,
    collect_partitions,
)
from casetally.streaming.job import StreamJob


class HourlyCountStream(StreamJob):
    """Counts follow-ups per team and completion hour, quarantining those filed too early or late.

    Lateness is computed from each row's own dates. A watermark would depend on micro-batch
    boundaries and would silently drop late rows.
    """

    inputs = ("follow_up_history",)
    max_delay_days = 7

    @property
    def counts(self) -> VersionedTable:
        schema = "team string, hour_start timestamp_ntz, follow_up_rows bigint, filed_late bigint"
        return self.stored("hourly_counts", schema)

    @property
    def set_aside(self) -> VersionedTable:
        return self.stored(
            "set_aside", build_schema_ddl(TABLE_SCHEMAS["follow_up_history"].columns)
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        delay_days = datediff("file_day", "done_ts")
        is_timely = delay_days.between(0, self.max_delay_days).eqNullSafe(True)
        self.set_aside.append(batch_id, batch_df.filter(~is_timely))
        new_counts_df = batch_df.filter(is_timely).select(
            "team",
            truncate_to_hour(col("done_ts")).alias("hour_start"),
            lit(1).alias("follow_up_rows"),
            (delay_days > 0).cast("int").alias("filed_late"),
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("follow_up_rows", "filed_late")
        ]
        hourly_groups = union_by_name(self.read(), new_counts_df).groupBy(
            "team", "hour_start"
        )
        self.counts.replace(batch_id, hourly_groups.agg(*sum_exprs))

    def read(self) -> DataFrame:
        return self.counts.read()


class ProductionProgressStream(StreamJob):
    """Compares the follow-ups filed so far with a static plan, per portfolio and ``file_day``."""

    inputs = ("follow_up_history",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        plan: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, output, rules)
        self.planned = get_planned_follow_ups(plan, rules).withColumnRenamed(
            "plan_date", "file_day"
        )
        self.progress = self.stored(
            "production_progress",
            "portfolio string, file_day date, "
            "allocated bigint, closed bigint, adherence_pct double",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        filed_df = self.rules.merge_portfolios(df.dropna(subset="portfolio"))
        return filed_df.selectExpr(
            "portfolio", "file_day", "int(case_id IS NOT NULL) AS closed"
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["portfolio", "file_day"]
        existing_df = self.read()
        is_affected = is_in_dates("file_day", distinct_days(batch_df, "file_day"))
        allocated_df = (
            self.planned.filter(is_affected)
            .groupBy(*keys)
            .agg(count("*").alias("allocated"))
        )
        updated_df = (
            union_by_name(existing_df.filter(is_affected), batch_df)
            .groupBy(*keys)
            .agg(F.sum("closed").alias("closed"))
            .join(allocated_df, keys, "left")
            .fillna({"allocated": 0})
        )
        self.progress.replace(
            batch_id,
            union_by_name(
                existing_df.filter(~is_affected), with_adherence_pct(updated_df)
            ),
        )

    def read(self) -> DataFrame:
        return self.progress.read()


class FollowUpMatchStream(StreamJob):
    """Matches planned follow-ups with those filed on the plan date or within the grace period.

    Either side may arrive arbitrarily late, which a watermarked join cannot handle. A plan row
    is written immediately as ``unmatched`` and updated when its follow-up arrives. Both sides are
    partitioned by plan date, and each micro-batch overwrites only the affected partitions.
    """

    inputs = ("work_plan", "follow_up_history")
    grace_days = 3

    @property
    def outcomes(self) -> VersionedTable:
        plan_ddl = build_schema_ddl(["row_seq", *REQUEST_KEY, "plan_date"])
        return self.stored("outcomes", f"{plan_ddl}, first_filed date, outcome string")

    @property
    def filings(self) -> VersionedTable:
        """The earliest filing date for each request and each plan date it could satisfy."""
        return self.stored(
            "filings",
            f"{build_schema_ddl([*REQUEST_KEY, 'plan_date'])}, first_filed date",
        )

    def prepare(self, plan_df: DataFrame, follow_ups_df: DataFrame) -> DataFrame:
        candidate_dates = sequence(date_sub("file_day", self.grace_days), "file_day")
        filed_df = follow_ups_df.dropna(subset="case_id").select(
            *REQUEST_KEY,
            explode(candidate_dates).alias("plan_date"),
            expr("file_day AS first_filed"),
        )
        planned_df = get_planned_follow_ups(plan_df, self.rules).select(
            "row_seq", *REQUEST_KEY, "plan_date"
        )
        return union_by_name(planned_df, filed_df)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        join_keys = [*REQUEST_KEY, "plan_date"]
        partition_expr = day_partition("plan_date")
        partitions = collect_partitions(batch_df, partition_expr)
        filings = union_by_name(
            self.filings.read(partitions), batch_df.filter("row_seq IS NULL")
        ).groupBy(*join_keys)
        filings = filings.agg(F.min("first_filed").alias("first_filed"))
        self.filings.replace_parts(
            batch_id, filings.hint("rebalance", "plan_date"), partition_expr, partitions
        )

        planned_df = union_by_name(
            self.outcomes.read(partitions), batch_df.filter("row_seq IS NOT NULL")
        )
        outcome = (
            when(isnull("first_filed"), "unmatched")
            .when(col("first_filed") == col("plan_date"), "on_day")
            .otherwise("late")
        )
        outcomes_df = null_safe_join(
            planned_df.select("row_seq", *join_keys),
            self.filings.read(partitions),
            join_keys,
        )
        outcomes_df = outcomes_df.withColumn("outcome", outcome).hint(
            "rebalance", "plan_date"
        )
        self.outcomes.replace_parts(batch_id, outcomes_df, partition_expr, partitions)

    def read(self) -> DataFrame:
        return self.outcomes.read()
