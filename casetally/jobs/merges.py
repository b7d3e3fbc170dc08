"""Incrementally maintained tables that merge each new batch without rereading earlier ones."""

from abc import ABC, abstractmethod
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    equal_null,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    size,
    struct,
    when,
)

from casetally.functions.dates import is_in_dates
from casetally.operators.archive import Archive, distinct_days
from casetally.operators.backlog import ASSIGNMENT_COLUMNS, build_state_bitmasks
from casetally.operators.rows import union_by_name
from casetally.rules import DEFAULT_RULES, ITEM_KEY, Rules
from casetally.sources.tables import build_schema_ddl
from casetally.sources.versioned import VersionedTable

_VERSION_FORMAT = "%Y%m%d"


class ExportMerge(ABC):
    """Base class for tables that merge full backlog exports in date order.

    The table version is the date of the last merged export and acts as a high-water mark: exports
    on or before that date are skipped.
    """

    name: str
    schema: str

    def __init__(self, spark: SparkSession, output: str):
        self.table = VersionedTable(spark, f"{output}/{self.name}", self.schema)

    def read(self) -> DataFrame:
        """Read the stored table."""
        return self.table.read()

    def merged_through(self) -> date | None:
        """Return the date of the last merged export, or None if nothing has been merged."""
        version = self.table.version()
        return (
            datetime.strptime(str(version), _VERSION_FORMAT).date()
            if version > 0
            else None
        )

    def merge(self, exports: DataFrame) -> None:
        """Merge one or more exports, identified by ``snapshot_date``."""
        if high_water_mark := self.merged_through():
            exports = exports.filter(col("snapshot_date") > high_water_mark)
        batch = Archive(exports)
        if batch.days:
            self._store(batch, int(batch.days[-1].strftime(_VERSION_FORMAT)))

    @abstractmethod
    def _store(self, batch: Archive, version: int) -> None:
        """Merge a batch of new exports into the stored table and write the result as ``version``."""


class BacklogState(ExportMerge):
    """One row per item ever seen, with its latest known state and whether it is still open.

    A merge reads and rewrites only the open items, and appends those no longer in the export as a
    new partition. An item that reappears is therefore stored twice until those partitions are
    compacted, so its rows are merged on read.
    """

    name = "backlog_state"
    schema = (
        f"{build_schema_ddl(ITEM_KEY + ASSIGNMENT_COLUMNS)}, "
        "first_seen date, last_seen date, exports_seen bigint, is_open boolean"
    )

    def read(self) -> DataFrame:
        return self._per_item(
            self.table.read(), F.sum("exports_seen"), self.merged_through()
        )

    def _store(self, batch: Archive, version: int) -> None:
        snapshot_date = col("snapshot_date")
        incoming = batch.rows.select(*ITEM_KEY, *ASSIGNMENT_COLUMNS, "snapshot_date")
        incoming = incoming.withColumns(
            {"first_seen": snapshot_date, "last_seen": snapshot_date}
        )
        exports_seen = coalesce(F.sum("exports_seen"), lit(0)) + size(
            collect_set(snapshot_date)
        )
        closed_partition, partitions_to_compact = self.table.next_addition(version)
        existing = self.table.read(["open", *partitions_to_compact])
        merged = self._per_item(
            union_by_name(existing, incoming), exports_seen, batch.days[-1]
        )
        partition = when(col("is_open"), "open").otherwise(closed_partition)
        self.table.replace_parts(
            version, merged, partition, ["open", *partitions_to_compact]
        )

    @staticmethod
    def _per_item(
        df: DataFrame, exports_seen: Column, last_day: date | None
    ) -> DataFrame:
        return (
            df.groupBy(*ITEM_KEY)
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max(struct("last_seen", *ASSIGNMENT_COLUMNS)).alias("latest"),
                exports_seen.alias("exports_seen"),
            )
            .select("*", "latest.*")
            .select(
                *ITEM_KEY,
                *ASSIGNMENT_COLUMNS,
                "first_seen",
                "last_seen",
                "exports_seen",
            )
            .withColumn("is_open", col("last_seen") == lit(last_day))
        )


class BacklogVersions(ExportMerge):
    """SCD Type 2 history of each item's assignee and phase, valid over ``[valid_from, valid_to)``.

    Only each item's latest version can still change, so a merge reads and rewrites just those.
    Superseded versions are written once, to a separate partition.
    """

    name = "backlog_versions"
    schema = f"{build_schema_ddl(ITEM_KEY)}, valid_from date, valid_to date, version_no int, {build_schema_ddl(ASSIGNMENT_COLUMNS)}"

    def _store(self, batch: Archive, version: int) -> None:
        new_intervals = batch.runs(
            build_state_bitmasks(batch, ASSIGNMENT_COLUMNS), "listed"
        )
        # End open versions at the first new export, where a new interval may extend them.
        valid_to = coalesce("valid_to", lit(batch.days[0]))
        existing = self.table.read(["latest"]).withColumn("valid_to", valid_to)

        window = Window.partitionBy(*ITEM_KEY).orderBy("valid_from")
        is_contiguous = equal_null(lag("valid_to").over(window), "valid_from")
        is_unchanged = equal_null(
            lag(struct(*ASSIGNMENT_COLUMNS)).over(window), struct(*ASSIGNMENT_COLUMNS)
        )
        base_version_no = coalesce(F.max("version_no").over(window), lit(1))
        versions = (
            union_by_name(existing, new_intervals)
            .withColumn("starts", ~(is_contiguous & is_unchanged))
            .withColumn("is_latest", isnull(lead("valid_from").over(window)))
            .withColumn(
                "version_no",
                base_version_no + count_if("starts").over(window).cast("int") - 1,
            )
            .groupBy(*ITEM_KEY, "version_no", *ASSIGNMENT_COLUMNS)
            .agg(
                F.min("valid_from").alias("valid_from"),
                max_by("valid_to", "valid_from").alias("valid_to"),
                bool_or("is_latest").alias("is_latest"),
            )
        )
        partition = when(col("is_latest"), "latest").otherwise(f"succeeded-{version}")
        self.table.replace_parts(version, versions, partition, ["latest"])


class FollowUpCounts:
    """Follow-up counts per portfolio and day, both as filed and restated by completion date."""

    schema = "portfolio string, report_date date, as_filed bigint, restated bigint, filed_late bigint"

    def __init__(self, spark: SparkSession, output: str, rules: Rules = DEFAULT_RULES):
        self.table = VersionedTable(spark, f"{output}/follow_up_counts", self.schema)
        self.rules = rules

    def read(self) -> DataFrame:
        """Read the stored counts."""
        return self.table.read()

    def merge(self, follow_ups: DataFrame) -> None:
        """Merge complete follow-up lists in any order, skipping each ``file_day`` already loaded."""
        existing = self.read()
        loaded_days = distinct_days(existing.filter("as_filed > 0"), "report_date")
        incoming = follow_ups.filter(~is_in_dates("file_day", loaded_days)).dropna(
            subset=["case_id", "portfolio"]
        )
        work_day = coalesce(col("done_ts").cast("date"), "file_day")
        increments = (
            self.rules.merge_portfolios(incoming)
            .groupBy("portfolio", "file_day", work_day.alias("work_day"))
            .count()
            .selectExpr(
                "portfolio",
                "stack(2, file_day, count, 0L, 0L,"
                " work_day, 0L, count, if(file_day > work_day, count, 0L))",
            )
        )
        totals = [
            F.sum(name).alias(name) for name in ("as_filed", "restated", "filed_late")
        ]
        merged = (
            existing.union(increments).groupBy("portfolio", "report_date").agg(*totals)
        )
        self.table.replace(self.table.version() + 1, merged)


def merge_in_batches(
    target: ExportMerge | FollowUpCounts,
    df: DataFrame,
    day_column: str,
    num_batches: int = 2,
) -> DataFrame:
    """Merge an archive into ``target`` in batches of successive days and return the stored table.

    An interruption loses at most the batch in progress.
    """
    days = distinct_days(df, day_column)
    for index in range(num_batches):
        if batch_days := days[
            len(days) * index // num_batches : len(days) * (index + 1) // num_batches
        ]:
            target.merge(
                df.filter(col(day_column).between(batch_days[0], batch_days[-1]))
            )
    return target.read()
