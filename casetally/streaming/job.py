"""Shared base for streaming jobs: declared inputs, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from casetally.rules import DEFAULT_RULES, Rules
from casetally.sources import files
from casetally.sources.tables import COLUMN_TYPES, TABLE_SCHEMAS, build_schema_ddl
from casetally.sources.versioned import VersionedTable

# Defaults the Parquet reader uses for columns missing from a file. They never occur in real exports.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "string": "'<column absent from file>'",
    "binary": "X'00FF00FF00FF00FF'",
    "date": "DATE '0001-02-03'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-02-03 04:05:06.789'",
}


def read_inbox(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Stream an input table from the Parquet files in a directory and its subdirectories.

    Streaming reads need an explicit schema, so a missing column would be read as nulls and a
    malformed export would look like a mass closure. Instead, the read task fails with the file
    path and column name before its batch writes anything. Spark already does this for type
    mismatches. The job can resume once the file is replaced with a valid one of the same name.
    """
    files.make_folder(spark, input_dir)
    table_spec = TABLE_SCHEMAS[table_name]
    schema = StructType.fromDDL(build_schema_ddl(TABLE_SCHEMAS[table_name].columns))
    column_checks = {}
    for name in table_spec.required:
        sentinel = _MISSING_COLUMN_SENTINELS[COLUMN_TYPES[name]]
        schema[name].metadata = {"EXISTS_DEFAULT": sentinel}
        error_message = concat(
            "_metadata.file_path", lit(f": column {name} is missing")
        )
        column_checks[name] = when(
            col(name) == expr(sentinel), raise_error(error_message)
        )
    stream_df = spark.readStream.schema(schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    # The filter validates columns that a job never uses. The others are also checked on every use,
    # since a job's own filter may run first and discard all rows of the malformed file.
    validated_columns = {
        name: check.otherwise(col(name)) for name, check in column_checks.items()
    }
    return stream_df.filter(coalesce(*column_checks.values(), lit(True))).withColumns(
        validated_columns
    )


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables under ``output``.

    After a restart, Spark retries the unfinished micro-batch with the same batch ID. Tables use
    that ID as their version, so writes that already succeeded are not applied twice.
    """

    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.output = output
        self.rules = rules

    def prepare(self, df: DataFrame) -> DataFrame:
        """Transform the job's inputs into the stream that is passed to ``store_batch``."""
        return df

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build a writer from one stream per input. The caller sets the trigger and starts it."""
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(self.store_batch)
        )

    def streams(self, inbox_dir: str) -> list[DataFrame]:
        """Return one stream per input table, read from ``<inbox_dir>/<table>``."""
        return [
            read_inbox(self.spark, f"{inbox_dir}/{table}", table)
            for table in self.inputs
        ]

    def catch_up(self, inbox_dir: str) -> None:
        """Process the files that have arrived in an inbox since the last run, then stop."""
        self.writer(*self.streams(inbox_dir)).trigger(
            availableNow=True
        ).start().awaitTermination()

    def stored(self, table_name: str, schema: str) -> VersionedTable:
        """Return the named versioned table in the job's output directory."""
        return VersionedTable(self.spark, f"{self.output}/{table_name}", schema)
