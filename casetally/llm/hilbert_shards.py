"""Sharding along a Hilbert curve, so that a filter on any of several columns skips most files.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    getbit,
    greatest,
    lit,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from casetally.functions.constants import array_literal
from casetally.llm.columns import column, unwrap_row, wrap_row
from casetally.session import run_concurrently
from casetally.sources.scratch import materialize, scratch_scope


def assign_hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    *,
    weight: str | None = None,
    tie_break: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's zero-based position in its shard.

    Each dimension, of any atomic type, is quantised into ``2**bits`` cells by exact rank, so a
    skewed column still spreads over its axis. Rows are sorted by Hilbert index, then by
    ``tie_break``, and split into contiguous shards whose row counts differ by at most one. With a
    ``weight`` column, each shard's weight is instead within the largest row weight of the mean.

    Nulls sort first in each dimension. A weight that is null or below 1 counts as 1. Tied and
    duplicate rows get adjacent positions, and a dense cell can span shards. Empty input gives empty
    output. The new columns overwrite columns of the same name; all others are preserved.
    """
    if shards < 1 or bits < 1 or not 0 < len(dimensions) * bits <= 63:
        raise ValueError(
            "Need at least one shard, and between 1 and 63 bits over all dimensions"
        )
    quantisers = (partial(_quantise, rows, name, bits) for name in dimensions)
    coordinates = run_concurrently(rows.sparkSession, *quantisers)
    row_weight = greatest(column(weight).cast("long"), lit(1)) if weight else lit(1)
    points = wrap_row(rows, load=row_weight, curve_index=curve_index(coordinates, bits))

    order_by = ["curve_index", *(col("row")[name] for name in tie_break)]
    ranked, total_weight = _with_running_totals(points, order_by)
    doubled_midpoint = "(2 * CAST(load_before AS decimal(20)) + load)"
    shard = expr(f"{doubled_midpoint} * {shards} DIV {2 * max(total_weight, 1)}").cast(
        "int"
    )
    ranked = ranked.withColumn("shard", shard)
    shard_offsets = ranked.groupBy("shard").agg(F.min("rows_before").alias("start"))
    ranked = ranked.join(broadcast(shard_offsets), "shard")
    ranked = ranked.withColumn("slot", col("rows_before") - col("start"))
    return unwrap_row(ranked, "curve_index", "shard", "slot")


def curve_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a cell whose coordinates are each below ``2**bits``.

    From the coarsest level down, the lower bits are reflected or swapped into the orientation of
    their sub-cube. The interleaved bits are then the index's Gray code (Skilling, "Programming
    the Hilbert curve", 2004). Both loops use ``aggregate`` because the optimizer would inline a
    chain of projections into an expression of exponential size.
    """
    bit_order = product(reversed(range(bits)), range(len(coordinates)))
    steps = array_literal(
        (
            {"axis": axis, "level": level, "finer": (1 << level) - 1}
            for level, axis in bit_order
        ),
        "struct<axis: int, level: int, finer: bigint>",
    )

    def reorient(point: Column, step: Column) -> Column:
        is_upper = getbit(point[step.axis], step.level) == 1
        swap_mask = point[0].bitwiseXOR(point[step.axis]).bitwiseAND(step.finer)

        def get_xor_mask(axis: Column) -> Column:
            reflect_mask = when(is_upper & (axis == 0), step.finer)
            return reflect_mask.when(
                ~is_upper & axis.isin(0, step.axis), swap_mask
            ).otherwise(0)

        return transform(
            point, lambda value, axis: value.bitwiseXOR(get_xor_mask(axis))
        )

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return index * 2 + (index + getbit(point[step.axis], step.level)) % 2

        return aggregate(steps, lit(0).cast("long"), append_bit)

    return aggregate(
        steps, array(*coordinates).cast("array<long>"), reorient, decode_gray_code
    )


def shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return shard pruning stats: ``n_rows`` and a ``(min, max, nulls)`` struct per dimension."""
    column_stats = (
        struct(
            F.min(column(name)).alias("min"),
            F.max(column(name)).alias("max"),
            count_if(column(name).isNull()).alias("nulls"),
        ).alias(name)
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *column_stats)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with one contiguous curve range per file."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.parquet(path, partitionBy="shard")


def _quantise(rows: DataFrame, name: str, bits: int) -> Column:
    """Map each value to the cell containing its mid-rank, collecting one lower bound per cell."""
    counts = rows.groupBy(column(name).alias("value")).agg(count("*").alias("load"))
    with scratch_scope(rows.sparkSession):
        ranked, total = _with_running_totals(counts, ["value"])
        cell = floor(
            (col("load_before") + col("load") / 2) / max(total, 1) * (1 << bits)
        )
        cell_minima = (
            ranked.filter("value IS NOT NULL")
            .groupBy(cell)
            .agg(F.min("value"))
            .collect()
        )
    if not cell_minima:
        return lit(0)
    cells, values = zip(*sorted(cell_minima))
    bounds = array(*map(lit, values)).cast(ArrayType(counts.schema["value"].dataType))

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= column(name), index + step).otherwise(
            index
        )

    steps = array_literal((1 << level for level in reversed(range(bits))), "int")
    index = aggregate(steps, lit(0), binary_search_step)
    return when(column(name).isNull(), 0).otherwise(
        array_literal(cells, "bigint")[index]
    )


def _with_running_totals(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add exclusive running totals ``rows_before`` and ``load_before``; also return total ``load``.

    Rows are range-partitioned on ``order_by``, and only the per-partition totals are collected.
    Range boundaries come from a sample, so the partitions are materialized before counting.
    """
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    total_rows = partitioned.groupBy("range").agg(count("*"), F.sum("load")).collect()
    totals = {part_id: sums for part_id, *sums in total_rows}
    sizes, loads = zip(
        *(totals.get(part_id, (0, 0)) for part_id in range(max(totals, default=0) + 1))
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def sum_preceding(amount: Column, partition_totals: Sequence[int]) -> Column:
        offset = array_literal(accumulate(partition_totals, initial=0), "bigint")[
            col("range")
        ]
        return offset + F.sum(amount).over(window) - amount

    running_totals = {
        "rows_before": sum_preceding(lit(1), sizes),
        "load_before": sum_preceding(col("load"), loads),
    }
    return partitioned.withColumns(running_totals), sum(loads)
