"""Point-in-time matching of web captures against URL blocklists and allowlists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_and,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    year,
)

from casetally.functions.constants import array_literal
from casetally.llm.columns import column, unwrap_row, wrap_row
from casetally.operators.joins import null_safe_join
from casetally.sources.scratch import materialize

# Optional scheme and user, the host, an optional port, and the path without query or fragment.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_ENTRY_KEYS = ("list_name", "verdict", "pattern")
_RESULT_COLUMNS = ("blocked", "list_name", "pattern", "valid_from", "valid_to")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list entries to ``(list_name, verdict, pattern, valid_from, valid_to)``.

    An entry has ``list_name``, ``verdict`` (``block`` or ``allow``), ``pattern`` (a domain, with
    or without a path), ``action`` (``add`` or ``remove``) and ``effective_at``. An interval runs
    from an addition to the next removal (exclusive); ``valid_to`` is null while it is active.

    Adding a listed pattern or removing an unlisted one is a no-op, so duplicate rows are harmless.
    Removals take precedence on equal timestamps. Entries with no host or timestamp, or with an
    unknown verdict or action, are ignored. A null ``list_name`` is treated as a regular name.
    """
    pattern = col("pattern")
    events = entries.filter(
        col("verdict").isin("block", "allow")
        & col("action").isin("add", "remove")
        & col("effective_at").isNotNull()
        & (size(_domain_labels(pattern)) > 0)
    ).withColumn(
        "pattern", _build_pattern(_domain_labels(pattern), _path_segments(pattern))
    )
    states = events.groupBy(*_ENTRY_KEYS, col("effective_at").alias("at")).agg(
        bool_and(col("action") == "add").alias("listed")
    )
    changes = _with_adjacent_value(states, "listed", later=False).filter(
        "listed != coalesce(neighbour, false)"
    )
    return (
        _with_adjacent_value(changes.drop("neighbour"), "at", later=True)
        .filter("listed")
        .select(
            *_ENTRY_KEYS,
            col("at").alias("valid_from"),
            col("neighbour").alias("valid_to")
        )
    )


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url: str = "url",
    fetched_at: str = "fetched_at"
) -> DataFrame:
    """Add ``blocked`` and the matched ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``.

    A pattern matches its domain and path, including subdomains and subpaths. Scheme, user, port,
    query, fragment and host case are ignored. Among the patterns active at fetch time, the longest
    domain takes precedence, then the longest path. Remaining ties go to ``allow``, then to the
    first list name in sort order. See :func:`build_validity_intervals` for ``entries``.

    Each input row gives one output row, including duplicates. A capture with no matching pattern,
    host or fetch time is not blocked and has nulls in the other new columns. The new columns
    overwrite columns of the same name.

    The as-of join is an equi-join on pattern and month, so a capture is only compared with that
    month's intervals, and adaptive query execution handles skewed hosts. Neither table is
    broadcast without a size check.
    """
    intervals = materialize(build_validity_intervals(entries), "intervals")
    wrapped_captures = wrap_row(captures, url=column(url), at=column(fetched_at))
    candidates = _generate_candidate_patterns(
        wrapped_captures.select("url", "at").dropna().distinct(), intervals
    )

    capture_months = (
        wrapped_captures.select(_month_index("at")).dropna().distinct().collect()
    )
    first_month = _month_index("valid_from")
    last_month = _month_index("valid_to")
    active_months = F.filter(
        array_literal((month for (month,) in capture_months), "int"),
        lambda month: month.between(first_month, coalesce(last_month, month)),
    )
    monthly_intervals = intervals.withColumn("month", explode(active_months))
    active_matches = candidates.join(monthly_intervals, ["pattern", "month"]).filter(
        "valid_from <= at AND (valid_to IS NULL OR at < valid_to)"
    )
    precedence = struct("breadth", "verdict", *_RESULT_COLUMNS[1:])
    best_matches = active_matches.groupBy("url", "at").agg(
        F.min(precedence).alias("entry")
    )
    joined = null_safe_join(
        wrapped_captures, best_matches.select("url", "at", "entry.*"), ["url", "at"]
    )
    return unwrap_row(
        joined.withColumn("blocked", expr("verdict <=> 'block'")), *_RESULT_COLUMNS
    )


def _generate_candidate_patterns(
    captures: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Generate every pattern that would match a capture, up to the maximum listed depth."""
    pattern = col("pattern")
    max_depths = intervals.agg(
        F.max(size(_domain_labels(pattern))), F.max(size(_path_segments(pattern)))
    )
    max_labels, max_segments = (depth or 0 for depth in max_depths.first())
    labels, segments, n_labels, n_segments = map(col, ("labels", "segments", "n", "m"))

    def explode_depths(parts: Column, max_depth: int) -> Column:
        return explode(sequence(lit(0), least(size(parts), lit(max_depth))))

    return (
        captures.withColumns(
            {
                "labels": _domain_labels(col("url")),
                "segments": _path_segments(col("url")),
            }
        )
        .withColumn("n", explode_depths(labels, max_labels))
        .filter(n_labels > 0)
        .withColumn("m", explode_depths(segments, max_segments))
        .select(
            "url",
            "at",
            _month_index("at").alias("month"),
            struct(-n_labels, -n_segments).alias("breadth"),
            _build_pattern(
                F.slice(labels, -n_labels, n_labels), F.slice(segments, 1, n_segments)
            ),
        )
    )


def _with_adjacent_value(
    events: DataFrame, value_col: str, *, later: bool
) -> DataFrame:
    """Add ``neighbour``: ``value_col`` of the entry's next (if ``later``) or previous event.

    One window runs within each month and another across months, so no window partition holds an
    entry's full history.
    """
    offset_fn, boundary_agg = (lead, min_by) if later else (lag, max_by)
    events = events.withColumn("month", _month_index("at"))
    keys = [*_ENTRY_KEYS, "month"]
    across_months = offset_fn("edge").over(
        Window.partitionBy(*_ENTRY_KEYS).orderBy("month")
    )
    boundaries = (
        events.groupBy(*keys)
        .agg(boundary_agg(value_col, "at").alias("edge"))
        .withColumn("edge", across_months)
    )
    within_month = offset_fn(value_col).over(Window.partitionBy(*keys).orderBy("at"))
    joined = null_safe_join(
        events.withColumn("neighbour", within_month), boundaries, keys
    )
    return joined.withColumn("neighbour", coalesce("neighbour", "edge")).drop(
        "month", "edge"
    )


def _domain_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments).alias("pattern")


def _month_index(timestamp_col: str) -> Column:
    return year(timestamp_col) * 12 + F.month(timestamp_col)
