"""Streaming ingestion of the spreadsheets that the offices deliver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from casetally.operators.rows import union_by_name
from casetally.sources.intake import QUARANTINE_SCHEMA, ROW_SCHEMA, TypedIngestion
from casetally.sources.scratch import scratch_scope
from casetally.sources.versioned import VersionedTable, collect_partitions
from casetally.streaming.job import StreamJob


class WorkbookLandingStream(StreamJob):
    """Keeps the rows of the latest accepted delivery per file name and quarantines invalid data.

    Rows are partitioned by the micro-batch that ingested them. A later batch rewrites only the
    partitions that contain a file it supersedes.
    """

    inputs = ("workbook_files",)

    @property
    def names(self) -> VersionedTable:
        counts_ddl = "deliveries bigint, refused bigint"
        current_file_ddl = "current_file_id bigint, data_rows bigint, landed_in string"
        return self.stored(
            "file_names", f"file_name string, {counts_ddl}, {current_file_ddl}"
        )

    @property
    def rows(self) -> VersionedTable:
        return self.stored("rows", f"{ROW_SCHEMA}, landed_in string")

    @property
    def quarantine(self) -> VersionedTable:
        return self.stored("quarantine", QUARANTINE_SCHEMA)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self._land(TypedIngestion(batch_df), batch_id)

    def _land(self, ingestion: TypedIngestion, batch_id: int) -> None:
        batch_partition = lit(f"batch-{batch_id}")
        self.quarantine.append(batch_id, ingestion.quarantine())

        old_names_df = self.names.read()
        new_names_df = _merge_file_names(
            old_names_df, ingestion.files().withColumn("landed_in", batch_partition)
        )
        superseded_df = old_names_df.dropna(subset="landed_in").join(
            new_names_df, "current_file_id", "left_anti"
        )
        partitions = collect_partitions(superseded_df, col("landed_in"))
        combined_df = union_by_name(
            self.rows.read(partitions),
            ingestion.rows().withColumn("landed_in", batch_partition),
        )
        current_df = combined_df.join(
            new_names_df.selectExpr("current_file_id AS file_id"),
            "file_id",
            "left_semi",
        )
        self.rows.replace_parts(batch_id, current_df, col("landed_in"), partitions)
        # Write this table last, because a retried batch derives its rows from the previous version.
        self.names.replace(batch_id, new_names_df)

    def read(self) -> DataFrame:
        return self.names.read().drop("landed_in")


def _merge_file_names(names_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Merge validated deliveries into each file name's counts and latest accepted delivery."""
    updates_df = files_df.selectExpr(
        "file_name",
        "1 AS deliveries",
        "int(status != 'accepted') AS refused",
        "if(status = 'accepted', file_id, NULL) AS current_file_id",
        "data_rows",
        "landed_in",
    )
    delivery = struct("current_file_id", "data_rows", "landed_in")
    return (
        union_by_name(names_df, updates_df)
        .groupBy("file_name")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("refused").alias("refused"),
            F.max(when(isnotnull("current_file_id"), delivery)).alias("current"),
        )
        .select("file_name", "deliveries", "refused", "current.*")
    )
