from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from casetally.functions import cells, dates, labels, ratios
from casetally.functions.constants import array_literal
from tests.support.frames import get_executed_plan, make_df, settings


def evaluate_expression(spark, expression, **columns) -> list:
    df = make_df(spark, pa.table(columns))
    return df.select(expression).toArrow().column(0).to_pylist()


def test_formats_percentages_at_full_precision_without_scientific_notation(spark):
    pairs = [
        (numerator, denominator)
        for denominator in range(1, 120)
        for numerator in range(130)
    ]
    pairs += [(1, 200_000), (1, 3 * 10**12), (10**9, 7)]
    numerators, denominators = zip(*pairs)
    formatted_col = ratios.format_percentage(ratios.percentage("part", "whole"))
    assert evaluate_expression(
        spark, formatted_col, part=numerators, whole=denominators
    ) == [
        np.format_float_positional(numerator / denominator * 100, trim="0") + "%"
        for numerator, denominator in pairs
    ]
    assert evaluate_expression(spark, formatted_col, part=[0, None], whole=[0, 4]) == [
        "nan%",
        "nan%",
    ]


def test_array_literal_preserves_values_and_is_constant_folded(spark):
    texts = ["a'\"\\", "ação \U0001f4ce", None]
    numbers = [0.1, 1e-300, -2 / 3]
    df = spark.range(1).select(
        array_literal(texts), array_literal(numbers, "double"), array_literal([])
    )
    assert tuple(df.first()) == (texts, numbers, [])
    assert "from_json" not in get_executed_plan(df.toDF("texts", "numbers", "nothing"))


def test_month_label_falls_back_to_month_number(spark):
    month_col = col("month").cast("int")
    months = [1, 2, 12]
    assert evaluate_expression(spark, labels.month_label(month_col), month=months) == [
        "JAN",
        "2",
        "12",
    ]
    assert evaluate_expression(
        spark, labels.month_label(month_col, ()), month=months
    ) == ["1", "2", "12"]


def test_normalizes_label_accents_case_and_whitespace(spark):
    variants = [
        "AÇÃO CIVIL",
        "ac\u0327a\u0303o\u00a0 civil\t",
        "\u2003acao\ncivil",
        None,
    ]
    normalized = evaluate_expression(
        spark, labels.normalize_label("label"), label=variants
    )
    assert normalized == ["acao civil"] * 3 + [None]


@pytest.mark.parametrize(
    "day", [date(2021, 1, 25) + timedelta(offset) for offset in range(7)]
)
def test_working_days_match_numpy(spark, day):
    offsets = list(range(1, 15))
    expected_dates = np.busday_offset(day, offsets, roll="backward").tolist()
    assert (
        evaluate_expression(spark, dates.add_working_days(day, col("n")), n=offsets)
        == expected_dates
    )

    deadlines = [day + timedelta(offset) for offset in range(-16, 16)]
    expected_counts = [
        sum(working_day <= deadline for working_day in expected_dates)
        for deadline in deadlines
    ]
    actual = evaluate_expression(
        spark, dates.working_days_until(day, "due"), due=[*deadlines, None]
    )
    assert actual == [*expected_counts, None]


def test_truncate_to_hour_preserves_hour_in_session_timezone_dst_gap(spark):
    actual = evaluate_expression(
        spark, dates.truncate_to_hour(col("at")), at=[datetime(2018, 11, 4, 0, 59, 59)]
    )
    assert actual == [datetime(2018, 11, 4)]


# Each case is (raw text, is numeric cell, expected value). The malformed cells are synthetic.
CELL_PARSING_CASES = {
    "bigint": [
        ("-12", False, -12),
        ("007", False, 7),
        ("1.2E3", True, 1200),
        ("9007199254740993.0", True, 9007199254740993),
        ("12.5", True, None),
        ("1.200", False, None),
        ("12\n", False, None),
        ("9223372036854775808", True, None),
        ("s/n", False, None),
    ],
    "string": [
        ("1.8E8", True, "180000000"),
        ("100", True, "100"),
        ("2.50", True, "2.5"),
        ("1E-3", True, "0.001"),
        (" 0030.0 ", False, " 0030.0 "),
    ],
    "timestamp_ntz": [
        ("44194.6198726852", True, datetime(2020, 12, 29, 14, 52, 37)),
        ("44194.9999999", True, datetime(2020, 12, 30)),
        ("-0.25", True, datetime(1899, 12, 29, 18)),
        ("04/11/2018 00:30:00", False, datetime(2018, 11, 4, 0, 30)),
        ("29/02/2020", False, datetime(2020, 2, 29)),
        ("31/02/2021", False, None),
        ("01/01/2021 24:00:00", False, None),
        ("2021-01-01", False, None),
        ("44194", False, None),
        ("3E6", True, None),
        ("1E12", True, None),
        ("1E300", True, None),
        ("NaN", True, None),
    ],
    "date": [
        ("44194.9", True, date(2020, 12, 29)),
        ("02/01/2021 10:00:00", False, date(2021, 1, 2)),
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", CELL_PARSING_CASES)
def test_cell_values_are_parsed_strictly(spark, data_type, ansi):
    texts, numeric_flags, expected = zip(*CELL_PARSING_CASES[data_type])
    parsed_col = cells.parse_cell_value(
        col("text"), col("numeric"), lit(date(1899, 12, 30)), data_type
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(
            spark, parsed_col, text=texts, numeric=numeric_flags
        ) == list(expected)
