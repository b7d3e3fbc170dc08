"""Month labels and label normalization."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lower,
    regexp_replace,
    trim,
    try_element_at,
)

from casetally.functions.constants import array_literal

# Portuguese month abbreviations, starting with January.
MONTH_NAMES = (
    "JAN",
    "FEV",
    "MAR",
    "ABR",
    "MAI",
    "JUN",
    "JUL",
    "AGO",
    "SET",
    "OUT",
    "NOV",
    "DEZ",
)
# The existing monthly reports label January by name and the other months by number.
JANUARY_ONLY = ("JAN",)


def month_label(month: Column, month_names: Sequence[str] = JANUARY_ONLY) -> Column:
    """Look up a month (1 to 12) in ``month_names``, falling back to its number as a string."""
    month_name = try_element_at(array_literal(month_names), month)
    return coalesce(month_name, month.cast("string"))


def normalize_label(label: Column | str) -> Column:
    """Lowercase a label, strip accents and normalize whitespace so that spelling variants match.

    Spark has no Unicode decomposition, so that step runs in an Arrow UDF. Apply this to distinct
    labels, not to every row of a large table.
    """

    @arrow_udf("string")
    def decompose_unicode(labels: pa.Array) -> pa.Array:
        return pc.utf8_normalize(labels, "NFD")

    normalized = lower(regexp_replace(decompose_unicode(label), r"\p{M}", ""))
    return trim(regexp_replace(normalized, r"\p{IsWhite_Space}+", " "))
