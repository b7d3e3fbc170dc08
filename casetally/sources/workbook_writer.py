"""Write a DataFrame to multiple workbooks. Spark renders the rows; each task zips whole files."""

import math
import re
from collections.abc import Collection, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    nullif,
    regexp_extract,
    row_number,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType

from casetally.functions.cells import build_row_xml, to_stored_cell
from casetally.functions.constants import array_literal
from casetally.functions.ratios import integer_divide
from casetally.operators.rows import add_row_number_per_key, union_by_name
from casetally.session import get_parallelism
from casetally.sources import files, xlsx
from casetally.sources.scratch import materialize

# The first row of a sheet holds the headers.
DATA_ROWS_PER_SHEET = xlsx.MAX_SHEET_ROWS - 1

_ROWS_PER_BLOCK = 2_000
_PART_SUFFIX = r"\.part(\d+)\.xlsx$"
_PART_FILE_PATTERN = f"(.*){_PART_SUFFIX}"


def write_workbooks(
    df: DataFrame,
    folder: str,
    book_name: Column,
    headers: Mapping[str, str],
    order_by: Sequence[Column | str],
    *,
    always: Collection[str] = (),
    ordered_across_files: bool = False,
    numbered: bool = False,
    rows_per_sheet: int = DATA_ROWS_PER_SHEET,
) -> list[str]:
    """Write each row's ``headers`` columns to ``<folder>/<book_name>.xlsx``; return the file URIs.

    Rows beyond the sheet limit roll over to ``<book_name>.part2.xlsx`` and so on, written by other
    tasks. Every sheet is sorted by ``order_by``. With ``ordered_across_files`` the order also holds
    across part files, which costs an extra shuffle and needs a sort key with few ties. Workbooks in
    ``always`` are written even if empty. Stale part files from an earlier, larger run are truncated
    to their header row.

    Set ``numbered`` if ``order_by`` names a single column that numbers each workbook's rows from 1
    without gaps. Row positions are then known, so all tasks can render a sheet in parallel.
    """
    if (
        not 0 < rows_per_sheet <= DATA_ROWS_PER_SHEET
        or len(headers) > xlsx.MAX_SHEET_COLUMNS
    ):
        raise ValueError(
            f"No sheet holds {rows_per_sheet} rows of {len(headers)} columns"
        )
    spark = df.sparkSession
    folder = files.make_folder(spark, folder)
    df = materialize(df.withColumn("_book", book_name), "workbook-rows")

    row_counts = dict.fromkeys(always, 0) | dict(df.groupBy("_book").count().collect())
    part_counts = {
        name: max(1, math.ceil(n / rows_per_sheet)) for name, n in row_counts.items()
    }
    if numbered:
        (row_number_col,) = order_by
        index = col(row_number_col) - 1
        position = {
            "_part": integer_divide(index, rows_per_sheet) + 1,
            "_row": index % rows_per_sheet + 2,
        }
        df = df.withColumns(position)
    elif max(part_counts.values(), default=1) > 1:
        df = add_row_number_per_key(
            df, ["_book"], order_by if ordered_across_files else [], "_line"
        )
        df = df.withColumn(
            "_part", integer_divide(col("_line") - 1, rows_per_sheet) + 1
        )
    else:
        df = df.withColumn("_part", lit(1))

    targets = _plan_output_files(spark, folder, part_counts)
    return _write_sheets(df, targets, headers, order_by, numbered) if targets else []


def part_number(file_name: Column | str) -> Column:
    """Extract the 1-based part number from a workbook's file name."""
    # A failed cast throws internally, so avoid that cost for every row of an unsuffixed first part.
    digits = nullif(regexp_extract(file_name, _PART_SUFFIX, 1), lit(""))
    return coalesce(digits.try_cast("bigint"), lit(1))


def _plan_output_files(
    spark: SparkSession, folder: str, part_counts: Mapping[str, int]
) -> pa.Table:
    """Assign an ID and URI to each workbook's part files, including those from earlier runs."""
    targets = {
        (name, part + 1) for name, count in part_counts.items() for part in range(count)
    }
    existing = (
        re.match(_PART_FILE_PATTERN, name)
        for name in files.find(spark, folder, "*.part*.xlsx")
    )
    targets |= {
        (match[1], int(match[2]))
        for match in existing
        if match and match[1] in part_counts
    }
    records = []
    for file_id, (name, part) in enumerate(sorted(targets)):
        uri = (
            f"{folder}/{name}.xlsx" if part == 1 else f"{folder}/{name}.part{part}.xlsx"
        )
        records.append({"_book": name, "_part": part, "_file": file_id, "_uri": uri})
    return pa.Table.from_pylist(records)


def _sort_into_blocks(
    df: DataFrame, order_by: Sequence[Column | str], num_sheets: int, numbered: bool
) -> DataFrame:
    """Assign ``_row`` and ``_block``, and sort each block's rows within a single partition.

    Pre-numbered rows are distributed across all tasks. Otherwise rows are partitioned by sheet.
    """
    num_tasks = get_parallelism(df.sparkSession)
    block_id = integer_divide(col("_row"), _ROWS_PER_BLOCK)
    if numbered:
        df = df.withColumn("_row", when(col("_is_header"), 1).otherwise(col("_row")))
        df = df.withColumn("_block", block_id).repartition(num_tasks, "_file", "_block")
    else:
        window = Window.partitionBy("_file").orderBy(
            desc_nulls_last("_is_header"), *order_by
        )
        df = df.repartitionById(min(num_sheets, num_tasks), "_file")
        df = df.withColumn("_row", row_number().over(window)).withColumn(
            "_block", block_id
        )
    return df.sortWithinPartitions("_file", "_row")


def _write_sheets(
    df: DataFrame,
    targets: pa.Table,
    headers: Mapping[str, str],
    order_by: Sequence[Column | str],
    numbered: bool,
) -> list[str]:
    """Render rows into compressed XML blocks, then write each file's blocks in a single task."""
    spark, column_letters = df.sparkSession, ["A"]
    while len(column_letters) < len(headers):
        column_letters.append(xlsx.next_column(column_letters[-1]))
    data_cells = [
        to_stored_cell(col(f"`{name}`"), df.schema[name].dataType) for name in headers
    ]
    header_cells = transform(
        array_literal(headers.values()), lambda text: to_stored_cell(text, StringType())
    )
    cells = when(col("_is_header"), header_cells).otherwise(array(*data_cells))

    targets_df = spark.createDataFrame(targets).withColumn(
        "_file", col("_file").cast("int")
    )
    header_df = targets_df.select("_file", lit(True).alias("_is_header"))
    df = union_by_name(
        df.join(broadcast(targets_df.drop("_uri")), ["_book", "_part"]), header_df
    )
    written_df = (
        _sort_into_blocks(df, order_by, len(targets), numbered)
        .select(
            "_file",
            "_block",
            build_row_xml(cells, column_letters, col("_row")).alias("xml"),
        )
        .withColumn("xml", col("xml").cast("binary"))
        .mapInArrow(xlsx.pack_rows, from_arrow_schema(xlsx.BLOCK_SCHEMA))
        .join(broadcast(targets_df.select("_file", "_uri")), "_file")
        .repartitionById(min(len(targets), get_parallelism(spark)), "_file")
        .withColumn("size", F.sum("size").over(Window.partitionBy("_file")))
        .sortWithinPartitions("_file", "_block")
        .select("_uri", "size", "packed")
        .mapInArrow(xlsx.zip_workbooks, "uri string")
    )
    return sorted(row.uri for row in written_df.collect())
