"""Union, rank, replicate and number rows without shuffling a whole group into a single task."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from casetally.functions.constants import array_literal
from casetally.operators.joins import null_safe_join
from casetally.session import get_parallelism
from casetally.sources.scratch import materialize

# When present, this column holds the number of identical rows that each row represents.
COPY_COUNT_COLUMN = "_copies"

_COPIES_IN_PLACE = 100
_COPIES_PER_CHUNK = 100_000
_BUCKETS_PER_TASK = 16


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Spark applies the limit both before and after the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null predicate for rows whose key may have too many rows for a single task.

    Rows are counted per hash bucket, so the data shuffled and collected is bounded by the number
    of tasks. A bucket is hot if it exceeds twice the mean bucket size; a key in any other bucket
    can only take up a small fraction of a task.
    """
    num_buckets = _BUCKETS_PER_TASK * get_parallelism(df.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = 2 * sum(bucket_sizes.values()) / num_buckets
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def row_weight(df: DataFrame) -> Column:
    """Return each row's copy count, or 1 if there is no copy count column."""
    return col(COPY_COUNT_COLUMN) if COPY_COUNT_COLUMN in df.columns else lit(1)


def replicate_rows(
    df: DataFrame, num_copies: Column, index_col: str, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row ``num_copies`` (at least 1) times, numbered from 1 in ``index_col``.

    Small counts are exploded without a shuffle. Large counts are first split into chunks and
    repartitioned across all tasks.
    """
    low_count_df = df.filter(num_copies <= _COPIES_IN_PLACE)
    high_count_df = df.filter(num_copies > _COPIES_IN_PLACE)
    chunk_ends = sequence(num_copies, lit(1), lit(-chunk))
    chunk_start = greatest(col(index_col) - (chunk - 1), lit(1))
    exploded_chunks = (
        high_count_df.withColumn(index_col, explode(chunk_ends))
        .repartition(get_parallelism(df.sparkSession))
        .withColumn(index_col, explode(sequence(chunk_start, index_col)))
    )
    return low_count_df.withColumn(
        index_col, explode(sequence(lit(1), num_copies))
    ).union(exploded_chunks)


def expand_copies(df: DataFrame) -> DataFrame:
    """Replicate each row by its ``COPY_COUNT_COLUMN`` value and drop that column."""
    return replicate_rows(df, col(COPY_COUNT_COLUMN), COPY_COUNT_COLUMN).drop(
        COPY_COUNT_COLUMN
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``, ordered by ``order_by``.

    Each task numbers one range partition. Only the partition sizes are collected to the driver.
    """
    indexed = _sort_and_index_partitions(df.repartitionByRange(*order_by), order_by)
    sizes = dict(indexed.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    row_number = array_literal(offsets, "bigint")[col("_slice")] + col("_index")
    return indexed.withColumn(output_col, row_number).drop("_slice", "_index")


def add_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each key as ``output_col``, ordered by ``order_by``.

    Unlike a ranking window, this lets a large group span many tasks. If ``order_by`` is empty, rows
    are numbered in their existing partitions, so large groups of identical rows stay distributed.
    """
    partitioned = df.repartitionByRange(*keys, *order_by) if order_by else df
    indexed = _sort_and_index_partitions(partitioned, [*keys, *order_by])
    running_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = (
        indexed.groupBy(*keys, "_slice")
        .agg(count("*").alias("_size"), F.max("_index").alias("_last"))
        .select(*keys, "_slice", (running_count - col("_last")).alias("_offset"))
    )
    return (
        null_safe_join(indexed, offsets, [*keys, "_slice"], "inner")
        .withColumn(output_col, col("_offset") + col("_index"))
        .drop("_slice", "_index", "_offset")
    )


def _sort_and_index_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort within partitions and add each row's partition ID and index within the partition.

    The result is materialized because range bounds are sampled and could differ between reads.
    """
    index = monotonically_increasing_id() % (1 << 33)
    indexed = df.sortWithinPartitions(*order_by).withColumns(
        {"_slice": spark_partition_id(), "_index": index}
    )
    return materialize(indexed, "numbered")
