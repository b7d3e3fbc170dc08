"""Closure ledger storage: a plain Parquet table partitioned by day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from casetally.sources import files
from casetally.sources.parquet import overwrite_partitions, overwrite_table
from casetally.sources.tables import LEDGER_COLUMNS, build_schema_ddl


class Ledger:
    """The table ``<output>/ledger``, partitioned by ``closed_date``."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.root = f"{output}/ledger"

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all partitions using ``schema``, or the standard ledger schema by default."""
        schema = (
            schema or StructType.fromDDL(build_schema_ddl(LEDGER_COLUMNS))
        ).toNullable()
        if not files.exists(self.spark, self.root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.root).to(schema)

    def read_all_columns(self) -> DataFrame:
        """Read all partitions, merging schemas to get extra follow-up columns. Opens every file."""
        return self.spark.read.parquet(self.root, mergeSchema=True)

    def replace_day(self, df: DataFrame, day: date) -> DataFrame:
        """Overwrite one day's partition with ``df``, mark it complete and return the stored rows.

        An empty ``df`` leaves the partition empty. No other partition is read or written.
        """
        overwrite_table(df.drop("closed_date").hint("rebalance"), self._folder(day))
        stored_df = self.spark.read.schema(df.schema).parquet(self._folder(day))
        return stored_df.withColumn("closed_date", lit(day))

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days`` in one pass, without marking them complete."""
        overwrite_partitions(df, self.root, "closed_date", days)

    def mark_finished(self, day: date) -> None:
        """Mark a day's partition as complete, even if it has no rows."""
        files.mark_success(self.spark, self._folder(day))

    def finished_days(self) -> set[date]:
        """Return the days with a success marker. Overwriting a partition clears its marker."""
        markers = files.find(
            self.spark, self.root, f"closed_date=*/{files.SUCCESS_MARKER}"
        )
        return {
            date.fromisoformat(marker.split("/")[0].split("=")[1]) for marker in markers
        }

    def _folder(self, day: date) -> str:
        return f"{self.root}/closed_date={day}"
