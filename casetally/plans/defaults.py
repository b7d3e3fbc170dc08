"""Default plan day, archive source and output folder for the built-in queries."""

import os
from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from casetally.functions.dates import yesterday
from casetally.operators.archive import Archive
from casetally.sources.scratch import new_scratch_path
from casetally.sources.tables import read_table

PLAN_DAY_ENV_VAR = "CASETALLY_PLAN_DAY"


def for_plan_day(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Supply a default for a query's ``day``, which cannot be inferred from the undated exports.

    Uses the ISO date in the ``CASETALLY_PLAN_DAY`` environment variable, or yesterday if unset.
    """

    @wraps(query)
    def wrapper(
        spark: SparkSession, folder: str, day: date | None = None, *args, **kwargs
    ):
        if day is None and PLAN_DAY_ENV_VAR in os.environ:
            day = date.fromisoformat(os.environ[PLAN_DAY_ENV_VAR])
        return query(spark, folder, day or yesterday(), *args, **kwargs)

    return wrapper


def read_archive(spark: SparkSession, folder: str) -> Archive:
    """Read the historical backlog exports from ``folder``."""
    return Archive(read_table(spark, folder, "backlog_history"))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path in shared scratch space."""
    return output or new_scratch_path(spark, "output")
