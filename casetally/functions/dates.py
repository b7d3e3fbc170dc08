"""Date arithmetic on naive local timestamps, independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    date_add,
    datediff,
    expr,
    hour,
    least,
    lit,
    make_dt_interval,
    when,
)

from casetally.functions.ratios import integer_divide


def yesterday() -> date:
    """Return the previous calendar day, without skipping weekends or holidays."""
    return date.today() - timedelta(days=1)


def parse_day_first_midnight(text: str) -> datetime:
    """Parse a ``dd/MM/yyyy`` string as a datetime at midnight."""
    return datetime.strptime(text, "%d/%m/%Y")


def is_in_dates(column: str, days: Collection[date]) -> Column:
    """Build an ``IN`` predicate that scales to thousands of dates.

    Unlike ``isin``, this sends Spark a single expression instead of one literal at a time.
    """
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"`{column}` IN ({literals})") if days else lit(False)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour, avoiding the time zone conversion in ``date_trunc``."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp))


def latest_on_or_before(dates: Column | str, day_column: str) -> Column:
    """Return the latest date in an array on or before ``day_column``, or null if there is none."""
    return array_max(F.filter(dates, lambda candidate: candidate <= col(day_column)))


def earliest_on_or_after(dates: Column | str, day_column: str) -> Column:
    """Return the earliest date in an array on or after ``day_column``, or null if there is none."""
    return array_min(F.filter(dates, lambda candidate: candidate >= col(day_column)))


def add_working_days(day: date, num_days: Column) -> Column:
    """Add ``num_days`` working days (Monday to Friday) to ``day``; 1 is the next working day."""
    monday, elapsed_days = _get_week_position(day)
    offset = num_days + (elapsed_days - 1)
    return date_add(
        lit(monday), (integer_divide(offset, 5) * 7 + offset % 5).cast("int")
    )


def working_days_until(day: date, deadline: Column | str) -> Column:
    """Count the weekdays after ``day`` up to and including ``deadline``; 0 if it has passed."""
    monday, elapsed_days = _get_week_position(day)
    calendar_days = datediff(deadline, lit(monday)) + 1
    working_days = (
        integer_divide(calendar_days, 7) * 5
        + least(calendar_days % 7, lit(5))
        - elapsed_days
    )
    return when(working_days < 0, 0).otherwise(working_days)


def _get_week_position(day: date) -> tuple[date, int]:
    """Return the week's Monday and its number of working days up to and including ``day``."""
    return day - timedelta(days=day.weekday()), min(day.weekday() + 1, 5)
