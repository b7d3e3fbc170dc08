"""Consolidate the offices' spreadsheets into one workbook per kind, preserving cell values."""

import re
from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    lit,
    map_filter,
    map_keys,
    substring_index,
    transform_values,
    url_decode,
    when,
)

from casetally.functions.cells import is_date_format, serial_to_timestamp
from casetally.operators.rows import add_row_number_per_key
from casetally.session import run_concurrently
from casetally.sources.headers import INPUT_HEADERS
from casetally.sources.intake import READ_COLUMNS, RawIngestion
from casetally.sources.parquet import store
from casetally.sources.scratch import materialize
from casetally.sources.workbook_reader import (
    cells_with_types,
    split_workbooks,
    sheet_records,
    workbook_files,
)
from casetally.sources.workbook_writer import (
    DATA_ROWS_PER_SHEET,
    part_number,
    write_workbooks,
)


def consolidate(
    deliveries: DataFrame, output: str, rows_per_sheet: int = DATA_ROWS_PER_SHEET
) -> DataFrame:
    """Overwrite ``<output>/consolidated/<kind>.xlsx`` and return the rows read back from it.

    Uses the latest accepted delivery of each file name. Rows are ordered by file name and sheet
    row, and columns are aligned by header. Cell types and values are preserved, even if invalid.
    Columns with a blank or duplicate header are ignored. ``<output>/origins`` records the lineage
    of each ``line_no``, and ``<output>/quarantine`` lists the rejected files.
    """
    spark = deliveries.sparkSession
    ingestion = RawIngestion(deliveries)
    current_records = ingestion.current_records()
    rows = current_records.filter("sheet_row IS NOT NULL AND size(cells) > 0").select(
        "kind", "file_name", "sheet_row", "cells", "formats", "day_zero"
    )
    rows = add_row_number_per_key(rows, ["kind"], ["file_name", "sheet_row"], "line_no")
    rows = rows.withColumn("cells", cells_with_types("cells")).drop(
        "formats", "day_zero"
    )
    rows = materialize(rows, "lines")

    def write_kind(kind: str, header_names: list[str]) -> list[str]:
        headers = {f"cell_{index}": header for index, header in enumerate(header_names)}
        cells = (col("cells")[header].alias(name) for name, header in headers.items())
        workbook_name = re.sub(
            r"[^\w -]", lambda match: "%" + match[0].encode().hex("%"), kind
        )
        return write_workbooks(
            rows.filter(col("kind") == kind).select("line_no", *cells),
            f"{output}/consolidated",
            lit(workbook_name),
            headers,
            ["line_no"],
            always=[workbook_name],
            numbered=True,
            rows_per_sheet=rows_per_sheet,
        )

    lineage, _, *written_paths = run_concurrently(
        spark,
        lambda: store(
            rows.select("kind", "line_no", "file_name", "sheet_row"), output, "origins"
        ),
        lambda: store(ingestion.quarantine(), output, "quarantine"),
        *(
            partial(write_kind, kind, headers)
            for kind, headers in _headers_by_kind(current_records).items()
        ),
    )
    workbooks = split_workbooks(
        workbook_files(spark, *(path for paths in written_paths for path in paths))
    )
    # Force a sort-merge join: the lineage compresses so well that Spark would broadcast millions of rows.
    return lineage.hint("merge").join(
        _read_consolidated_rows(workbooks, rows_per_sheet), ["kind", "line_no"]
    )


def _headers_by_kind(records: DataFrame) -> dict[str, list[str]]:
    """Return each kind's headers: standard headers in their defined order, then the rest by name.

    A known kind with no deliveries gets its default headers, so its workbook is still overwritten.
    """
    header_rows = records.filter("sheet_row IS NULL").select(
        "kind", explode(map_keys("cells"))
    )
    standard_headers = list(INPUT_HEADERS.values())
    headers = defaultdict(set)
    for kind, header in header_rows.distinct().collect():
        headers[kind].add(header)
    for kind, columns in READ_COLUMNS.items():
        headers.setdefault(kind, set(map(INPUT_HEADERS.get, columns)))
    return {
        kind: [header for header in standard_headers if header in names]
        + sorted(names.difference(standard_headers))
        for kind, names in headers.items()
    }


def _read_consolidated_rows(workbooks: DataFrame, rows_per_sheet: int) -> DataFrame:
    """Split each row's cells into date, number and text maps. Out-of-range dates count as numbers."""

    def parse_date_cell(header: Column, format_code: Column) -> Column:
        timestamp = serial_to_timestamp(col("cells")[header], col("day_zero"))
        return when(is_date_format(format_code), timestamp)

    def has_key(map_column: str, key: Column) -> Column:
        return array_contains(map_keys(map_column), key)

    dates = map_filter(
        transform_values("formats", parse_date_cell), lambda _, value: value.isNotNull()
    )
    numbers = map_filter(
        "cells", lambda name, _: has_key("formats", name) & ~has_key("dates", name)
    )
    rows = (
        sheet_records(workbooks).dropna(subset="sheet_row").withColumn("dates", dates)
    )
    return rows.select(
        url_decode(substring_index("kind", ".", 1)).alias("kind"),
        ((part_number("file_name") - 1) * rows_per_sheet + col("sheet_row") - 1).alias(
            "line_no"
        ),
        "dates",
        transform_values(numbers, lambda _, text: text.cast("double")).alias("numbers"),
        map_filter("cells", lambda name, _: ~has_key("formats", name)).alias("texts"),
    )
