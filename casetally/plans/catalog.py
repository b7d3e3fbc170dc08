"""Catalog of built-in queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from casetally.plans import (
    audits,
    backlog,
    cases,
    daily,
    history,
    incremental,
    outlook,
    streams,
    workbooks,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        daily,
        history,
        backlog,
        audits,
        cases,
        outlook,
        incremental,
        workbooks,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
