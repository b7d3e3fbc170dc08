"""Read workbooks in parallel, with each delivered file as a unit of work."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    length,
    lit,
    map_contains_key,
    map_keys,
    nullif,
    raise_error,
    regexp_extract,
    sort_array,
    substr,
    transform_values,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from casetally.functions.cells import parse_cell_value, copy_cell
from casetally.functions.constants import array_literal
from casetally.operators.rows import add_global_row_number
from casetally.session import get_parallelism
from casetally.sources import files, xlsx
from casetally.sources.tables import COLUMN_TYPES, TABLE_SCHEMAS

_BYTES_PER_SPLIT = 1 << 20


def workbook_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively load the .xlsx files in ``paths`` with the ``workbook_files`` table schema.

    ``kind`` is the file name without its extension, as in ``<office>/<kind>.xlsx``. ``file_id``
    is a hash of the path, so it is stable across runs but does not reflect arrival order.
    """
    files_df = spark.read.load(
        list(paths),
        format="binaryFile",
        pathGlobFilter="*.xlsx",
        recursiveFileLookup=True,
    )
    return files_df.select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_name"),
        _kind_from_path("path"),
        col("content").alias("file_bytes"),
    )


def split_workbooks(workbooks: DataFrame, size: int = _BYTES_PER_SPLIT) -> DataFrame:
    """Split ``write_workbooks`` output into small workbooks, to read long sheets in parallel.

    Each split has the source file's name and header row, and about ``size`` bytes of XML. Row
    numbers are preserved.
    """
    split_fn = partial(xlsx.cut_workbooks, size=size)
    files_df = workbooks.select("file_name", "file_bytes")
    splits_df = files_df.mapInArrow(
        split_fn, from_arrow_schema(xlsx.SPLIT_SCHEMA)
    ).select(
        xxhash64("file_name", "excerpt").alias("file_id"),
        "file_name",
        _kind_from_path("file_name"),
        "file_bytes",
    )
    return splits_df.repartition(get_parallelism(workbooks.sparkSession), "file_id")


def read_folder_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the .xlsx files under a folder, named by relative path and numbered in that order.

    ``file_id`` is a tiebreaker between plan rows, so numbering by relative path keeps results
    independent of the folder's location.
    """
    prefix = lit(files.qualify_uri(spark, folder).rstrip("/") + "/")
    rel_path = substr("file_name", length(prefix) + 1)
    files_df = (
        workbook_files(spark, folder).drop("file_id").withColumn("file_name", rel_path)
    )
    return add_global_row_number(
        files_df.select("file_name"), ["file_name"], "file_id"
    ).join(files_df, "file_name")


def sheet_records(
    deliveries: DataFrame,
    required: Column | None = None,
    wanted: Column | None = None,
    *,
    keep_repeats: bool = True,
) -> DataFrame:
    """Parse the first sheet of every delivered file into untyped records.

    A row record has ``sheet_row``, ``cells`` (raw text by header, omitting blanks) and
    ``formats`` (number formats of its numeric cells). Each file also has one summary record with
    a null ``sheet_row``. It holds either a parse error in ``damage``, or ``data_rows`` and the
    headers as the keys of ``cells``.

    Spark cannot push column pruning into the Python step, so ``wanted`` lists the headers to
    read: a null array reads all of them, and an empty array reads no rows. A file that is corrupt
    or missing a ``required`` header yields no rows, and only such files retain ``file_bytes``.
    """
    files_df = deliveries.select(
        *TABLE_SCHEMAS["workbook_files"].required,
        coalesce(lit(required), array_literal([])).alias("required"),
        lit(wanted).cast("array<string>").alias("wanted"),
    )
    if len(deliveries.inputFiles()) < (
        num_tasks := get_parallelism(deliveries.sparkSession)
    ):
        files_df = files_df.repartition(num_tasks, "file_id")
    unzip_fn = partial(xlsx.unzip_workbooks, keep_repeats=keep_repeats)
    return files_df.mapInArrow(unzip_fn, from_arrow_schema(xlsx.RECORD_SCHEMA))


def raw_cell_text(header: str) -> Column:
    """Return a cell's raw text, or null if the cell is blank or the header is missing."""
    return try_element_at("cells", lit(header))


def typed_cell(header: str, data_type: str, fractions: bool = False) -> Column:
    """Parse a cell as ``data_type``, returning null if it is blank, missing or unparseable."""
    is_number = map_contains_key("formats", header)
    return parse_cell_value(
        raw_cell_text(header), is_number, col("day_zero"), data_type, fractions
    )


def cells_with_types(cells: Column | str) -> Column:
    """Return a map of a record's cells with their types, so they can be written back unchanged."""

    def attach_type(header: Column, text: Column) -> Column:
        return copy_cell(text, try_element_at("formats", header), col("day_zero"))

    return transform_values(cells, attach_type)


def read_sheets(
    deliveries: DataFrame, headers: Mapping[str, str], *, fractions: bool = False
) -> DataFrame:
    """Read ``file_name``, ``sheet_row`` and the columns in ``headers`` (column name to header).

    Standard columns get their standard type; others are strings. A corrupt file, missing header or
    unparseable cell fails the job; ``TypedIngestion`` quarantines these instead. Timestamps are
    rounded to seconds unless ``fractions`` is set.
    """
    required = array_literal(headers.values())
    missing = array_except(required, map_keys("cells"))
    file_error = coalesce("damage", concat(lit("missing "), join_sorted_names(missing)))
    typed_columns = []
    for column, header in headers.items():
        cell_error = when(isnotnull(raw_cell_text(header)), f"unreadable {header}")
        value = typed_cell(header, COLUMN_TYPES.get(column, "string"), fractions)
        typed_columns.append(coalesce(value, _raise_on_error(cell_error)).alias(column))
    records_df = sheet_records(deliveries, required, required)
    data_df = records_df.where(isnotnull("sheet_row") | _raise_on_error(file_error))
    return data_df.select("file_name", "sheet_row", *typed_columns)


def join_sorted_names(names: Column) -> Column:
    """Join an array of names with commas in code point order, or return null if it is empty."""
    return nullif(array_join(sort_array(names), ", "), lit(""))


def _kind_from_path(path: str) -> Column:
    return regexp_extract(path, r"([^/]*)\.xlsx$", 1).alias("kind")


def _raise_on_error(error: Column) -> Column:
    """Raise with the file name and message where ``error`` is set; otherwise evaluate to null."""
    return when(isnotnull(error), raise_error(concat_ws(": ", "file_name", error)))
