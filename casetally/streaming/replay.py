"""Replay archived tables through a streaming job to backfill it before live files arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from casetally.sources import files
from casetally.sources.parquet import overwrite_table_unsorted
from casetally.sources.tables import read_table
from casetally.streaming.job import StreamJob

# The column that defines each table's arrival order.
ARRIVAL_ORDER = {
    "backlog_history": "snapshot_date",
    "follow_up_history": "file_day",
    "work_plan": "row_seq",
    "workbook_files": "received_ts",
}


def replay(job: StreamJob, source_dir: str, num_deliveries: int = 3) -> DataFrame:
    """Backfill a new job from the tables in ``source_dir``, batch by batch, and return its result.

    Deliveries are staged and then moved into ``<output>/inbox`` one at a time, so each appears
    atomically and an interrupted replay resumes with the remaining ones. The job can continue
    with live files in the same inbox afterwards.
    """
    spark = job.spark
    inbox_dir = f"{job.output}/inbox"
    staging_dir = f"{job.output}/replay"
    for table in job.inputs:
        if not files.exists(spark, f"{staging_dir}/{table}/{files.SUCCESS_MARKER}"):
            df = read_table(spark, source_dir, table)
            delivery_id = delivery_number(df, ARRIVAL_ORDER[table], num_deliveries)
            df = df.withColumn("delivery", delivery_id)
            partitions = [
                row.delivery for row in df.select("delivery").distinct().collect()
            ]
            overwrite_table_unsorted(
                df, f"{staging_dir}/{table}", "delivery", partitions
            )

    query = job.writer(*job.streams(inbox_dir)).start()
    try:
        for delivery_id in range(num_deliveries):
            for delivery_path in files.find(
                spark, staging_dir, f"*/delivery={delivery_id}"
            ):
                files.move(
                    spark,
                    f"{staging_dir}/{delivery_path}",
                    f"{inbox_dir}/{delivery_path}",
                )
            query.processAllAvailable()
    finally:
        query.stop()
    return job.read()


def delivery_number(df: DataFrame, column: str, num_buckets: int) -> Column:
    """Return each row's zero-based index among ``num_buckets`` equal-width buckets of a column."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    bucket = lit(0)
    if min_value is not None:
        for i in range(1, num_buckets):
            boundary = lit(str(min_value + (max_value - min_value) * i // num_buckets))
            bucket += (col(column) > boundary.cast(df.schema[column].dataType)).cast(
                "int"
            )
    return bucket
