"""Column expressions that parse raw spreadsheet cells and serialize typed values to sheet XML."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    datediff,
    expr,
    extract,
    floor,
    format_string,
    hour,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    minute,
    nvl2,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from casetally.functions.constants import array_literal
from casetally.sources.xlsx import (
    MAX_CELL_CHARACTERS,
    DATE_STYLE,
    EXCEL_EPOCH,
    NUMBER_STYLE,
    TIME_STYLE,
)

STORED_CELL_SCHEMA = "struct<text:string,style:string>"

_SECONDS_PER_DAY = 86_400
_MICROSECONDS_PER_DAY = _SECONDS_PER_DAY * 10**6
# Matches the bracketed IDs of the built-in date and time number formats.
_BUILT_IN_DATE_FORMAT = r"\A\[(1[4-9]|2[0-27-9]|3[0-6]|4[5-7]|5[0-8])]\z"
# Matches the parts of a format code that do not render the value: literals, colours and conditions.
_FORMAT_LITERAL_PATTERN = r'"[^"]*"|[\\_*].|\[(?![hms]+])[^\]]*]'
_DAY_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/((?!0000)\d{4})((?: \d\d:\d\d:\d\d)?)\z"
# Spreadsheet programs keep 15 significant digits, so longer IDs are written as text.
_LARGEST_EXACT_NUMBER = 10**15 - 1
# Characters that are invalid in XML. Sheets escape them in the form _x001F_.
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
_XML_SPECIAL_CHARS = r"[\x00-\x1F&<>_\uFFFE-\uFFFF]"
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def parse_cell_value(
    text: Column,
    is_number: Column,
    epoch: Column,
    data_type: str,
    keep_subseconds: bool = False,
) -> Column:
    """Parse a cell as a string, bigint, timestamp_ntz or date, returning null on failure.

    Integers may be stored as numbers or as text. Dates are serial numbers relative to ``epoch``,
    or day-first text. They are rounded to the second unless ``keep_subseconds`` is set.
    """
    if data_type in ("timestamp_ntz", "date"):
        timestamp = serial_to_timestamp(text, epoch, keep_subseconds)
        return (
            when(is_number, timestamp)
            .otherwise(parse_day_first_timestamp(text))
            .cast(data_type)
        )
    normalized = when(is_number, format_plain_number(text)).otherwise(text)
    if data_type == "bigint":
        normalized = regexp_extract(normalized, r"\A[+-]?\d+\z", 0)
    return normalized.try_cast(data_type)


def format_plain_number(number: Column) -> Column:
    """Format a numeric string without an exponent or trailing decimal zeros: 1.5E3 becomes 1500."""
    fixed_point = format_string("%.30f", number.try_cast("double"))
    digits = when(number.rlike(r"\A-?[\d.]+[eE][+-]?\d+\z"), fixed_point).otherwise(
        number
    )
    return regexp_replace(digits, r"(\.\d*[1-9])0+\z|\.0*\z", "$1")


def parse_day_first_timestamp(text: Column) -> Column:
    """Parse ``dd/MM/yyyy`` with an optional ``HH:mm:ss``, returning null for any other input."""
    iso_text = when(
        text.rlike(_DAY_FIRST_PATTERN),
        regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1$4"),
    )
    return iso_text.try_cast("timestamp_ntz")


def serial_to_timestamp(
    serial: Column, epoch: Column, keep_subseconds: bool = False
) -> Column:
    """Convert a serial date to a timestamp, returning null outside the years 1 to 9999.

    Rounds to the second, or to the microsecond if ``keep_subseconds`` is set.
    """
    seconds = rint(serial.try_cast("double") * _SECONDS_PER_DAY).try_cast("bigint")
    if keep_subseconds:
        seconds = F.round(serial.try_cast("decimal(23,16)") * _SECONDS_PER_DAY, 6)
    min_serial, max_serial = (
        datediff(lit(str(bound)), epoch) for bound in (date.min, date.max)
    )
    timestamp = epoch.cast("timestamp_ntz") + expr("INTERVAL 1 SECOND") * seconds
    return when(
        floor(seconds / _SECONDS_PER_DAY).between(min_serial, max_serial), timestamp
    )


def is_date_format(format_code: Column) -> Column:
    """Check whether a format code or bracketed built-in format ID represents a date or time."""
    has_date_part = regexp_replace(
        lower(format_code), _FORMAT_LITERAL_PATTERN, ""
    ).rlike("[dmyhs]")
    return format_code.rlike(_BUILT_IN_DATE_FORMAT) | has_date_part


def to_stored_cell(value: Column, data_type: DataType) -> Column:
    """Convert a value to a stored cell: a struct of ``text`` and ``style`` (null for text cells)."""
    style = lit(None)
    if data_type.simpleString() == STORED_CELL_SCHEMA:
        return value
    if isinstance(data_type, DateType):
        value = datediff(value, lit(str(EXCEL_EPOCH)))
        style = lit(DATE_STYLE)
    elif isinstance(data_type, (TimestampNTZType, TimestampType)):
        value = _timestamp_to_serial(value.cast("timestamp_ntz"))
        style = lit(TIME_STYLE)
    elif isinstance(data_type, NumericType):
        style = when(
            value.between(-_LARGEST_EXACT_NUMBER, _LARGEST_EXACT_NUMBER), NUMBER_STYLE
        )
    return struct(value, style).cast(STORED_CELL_SCHEMA)


def copy_cell(text: Column, number_format: Column, epoch: Column) -> Column:
    """Convert a source cell to a stored cell, preserving its type and value.

    ``number_format`` is null for text cells.
    """

    def build_cell(value: Column, style: Column) -> Column:
        return struct(value, style).cast(STORED_CELL_SCHEMA)

    epoch_offset = datediff(epoch, lit(str(EXCEL_EPOCH)))
    serial = text.try_cast("double") + epoch_offset
    rebased_text = coalesce(when(epoch_offset != 0, serial.cast("string")), text)
    date_style = when(serial % 1 == 0, DATE_STYLE).when(isnotnull(serial), TIME_STYLE)
    # Handle text cells first, since every failed cast incurs the cost of an exception.
    return (
        when(isnull(number_format), build_cell(text, lit(None)))
        .when(is_date_format(number_format), build_cell(rebased_text, date_style))
        .otherwise(build_cell(text, when(isnotnull(serial), NUMBER_STYLE)))
    )


def truncate_for_cell(value: Column, data_type: DataType) -> Column:
    """Truncate strings to the maximum cell length and timestamps to whole seconds."""
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return value - expr("INTERVAL 1 SECOND") * (extract(lit("SECOND"), value) % 1)
    return (
        substring(value, 1, MAX_CELL_CHARACTERS)
        if isinstance(data_type, StringType)
        else value
    )


def build_cell_xml(cell: Column, address: Column) -> Column:
    """Serialize a stored cell to sheet XML, returning null for a null value.

    The expression raises an error if the text exceeds the maximum cell length.
    """
    text, style = cell["text"], cell["style"]
    length_error = raise_error(
        _concat_parts("Cell ", address, f" exceeds {MAX_CELL_CHARACTERS} characters")
    )
    number_xml = _concat_parts(' s="', style, '"><v>', text, "</v>")
    plain_xml = _concat_parts(' t="inlineStr"><is><t>', text, "</t></is>")
    escaped_xml = _concat_parts(
        ' t="inlineStr"><is><t xml:space="preserve">', _escape_xml(text), "</t></is>"
    )
    needs_escaping = text.rlike(_XML_SPECIAL_CHARS) | (text != trim(text))
    is_too_long = length(text) > MAX_CELL_CHARACTERS
    text_xml = (
        when(is_too_long, length_error)
        .when(needs_escaping, escaped_xml)
        .otherwise(plain_xml)
    )
    return _concat_parts(
        '<c r="', address, '"', nvl2(style, number_xml, text_xml), "</c>"
    )


def build_row_xml(
    cells: Column, column_letters: Sequence[str], row_number: Column
) -> Column:
    """Serialize an array of stored cells to a sheet XML row, addressed by ``column_letters``."""
    row_number = row_number.cast("string")
    cells_xml = zip_with(
        cells,
        array_literal(column_letters),
        lambda cell, letter: build_cell_xml(cell, concat(letter, row_number)),
    )
    return _concat_parts(
        '<row r="', row_number, '">', concat_ws("", cells_xml), "</row>"
    )


def _timestamp_to_serial(timestamp: Column) -> Column:
    """Return days since the Excel epoch as a decimal, since a double would lose microseconds."""
    hours = datediff(timestamp, lit(str(EXCEL_EPOCH))).cast("long") * 24 + hour(
        timestamp
    )
    microseconds = (extract(lit("SECOND"), timestamp) * 10**6).cast("long")
    total_microseconds = (hours * 60 + minute(timestamp)) * 60 * 10**6 + microseconds
    return (total_microseconds.cast("decimal(23,4)") / _MICROSECONDS_PER_DAY).cast(
        "decimal(23,16)"
    )


def _escape_xml(text: Column) -> Column:
    def escape_invalid_char(character: Column) -> Column:
        escape_sequence = format_string("_x%04X_", F.ascii(character))
        return when(character.rlike(_INVALID_XML_CHARS), escape_sequence).otherwise(
            character
        )

    # Escape the underscore in literal text that looks like the start of an escape sequence.
    text = regexp_replace(text, r"_(?=x\p{XDigit}{4})", "_x005F_")
    for character, entity in _XML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    segments = split(text, f"(?={_INVALID_XML_CHARS})|(?<={_INVALID_XML_CHARS})")
    return array_join(transform(segments, escape_invalid_char), "")


def _concat_parts(*parts: Column | str) -> Column:
    return concat(*map(lit, parts))
