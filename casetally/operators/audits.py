"""Data quality checks for input problems that would silently distort the reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    equal_null,
    explode,
    expr,
    first,
    grouping,
    isnotnull,
    isnull,
    lit,
    nullif,
    row_number,
    sha2,
    struct,
    when,
)

from casetally.functions.constants import array_literal
from casetally.functions.labels import normalize_label
from casetally.operators.archive import Archive
from casetally.operators.joins import null_safe_join
from casetally.operators.rows import has_hot_key, union_by_name
from casetally.operators.work_plan import top_ranked_row, dedup_precedence
from casetally.rules import DEFAULT_RULES, ITEM_KEY, PLAN_SLOT_KEY, REQUEST_KEY, Rules
from casetally.sources.scratch import materialize

# The daily job's join and grouping keys.
PROFILED_COLUMNS = (
    *ITEM_KEY,
    "portfolio",
    "request_type",
    "phase",
    "assignee",
    "due_date",
    "plan_date",
)


def profile_inputs(
    tables: Mapping[str, DataFrame], columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute row, null, distinct and most-frequent-value counts per table and existing column."""
    counts = [
        _value_counts(df, present_columns).withColumn("table_name", lit(table_name))
        for table_name, df in tables.items()
        if (present_columns := _existing_columns(df, columns))
    ]
    return (
        union_by_name(*counts)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("holders").alias("total_rows"),
            expr("sum(if(has_value, 0, holders))").alias("null_rows"),
            count_if("has_value").alias("distinct_values"),
            expr("max(if(has_value, holders, 0))").alias("top_value_rows"),
        )
    )


def find_label_variants(
    tables: Sequence[DataFrame], columns: Sequence[str] = ("portfolio", "phase")
) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, accents or whitespace."""
    label_window = Window.partitionBy("column_name", "folded")
    frequency_window = label_window.orderBy(desc("spelling_rows"), "spelling")
    return (
        union_by_name(*(df.select(*_existing_columns(df, columns)) for df in tables))
        .unpivot([], list(columns), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("spelling_rows"))
        .withColumn("folded", normalize_label("spelling"))
        .select(
            "column_name",
            "spelling",
            first("spelling").over(frequency_window).alias("usual_spelling"),
            "spelling_rows",
            first("spelling_rows").over(frequency_window).alias("usual_rows"),
        )
        .filter("spelling != usual_spelling")
    )


def with_plan_faults(plan: DataFrame) -> DataFrame:
    """Add ``faults``, the reasons reports would drop, skip or mislabel the row (null if valid)."""
    checks = {
        "no_case_id": isnull("case_id"),
        "no_portfolio": isnull("portfolio"),
        "no_phase": isnull("phase"),
        "no_plan_date": isnull("plan_date"),
        "negative_case_id": col("case_id") < 0,
        "planned_before_entry": datediff("plan_date", "entry_ts") < 0,
    }
    faults = concat_ws(",", *(when(failed, fault) for fault, failed in checks.items()))
    return plan.withColumn("faults", nullif(faults, lit("")))


def find_dropped_duplicates(plan: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find the rows that deduplication drops from a normalized plan, and the row kept for each."""
    decided_by = (
        when(~equal_null("phase", "kept.phase"), "phase")
        .when(~equal_null("due_date", "kept.due_date"), "due_date")
        .otherwise("row_seq")
    )
    return (
        _with_surviving_row(plan)
        .filter("row_seq != kept.row_seq")
        .select(
            "row_seq",
            "case_id",
            "plan_date",
            col("kept.row_seq").alias("kept_row_seq"),
            decided_by.alias("decided_by"),
            (rules.is_request() & ~rules.is_request("kept.phase")).alias(
                "request_evicted"
            ),
        )
    )


def audit_join_keys(
    before: DataFrame, after: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report duplicate or incomplete join keys in two exports, with counted and expected closures."""
    combined = union_by_name(
        before.select(*ITEM_KEY, rules.is_request().alias("was_request")),
        after.select(*ITEM_KEY, rules.is_request().alias("is_request")),
    )
    return (
        combined.groupBy(*ITEM_KEY)
        .agg(
            count("was_request").alias("prev_rows"),
            count("is_request").alias("curr_rows"),
            count_if("was_request").alias("prev_requests"),
            count_if("is_request").alias("curr_requests"),
        )
        .withColumn("null_fields", sum(isnull(name).cast("int") for name in ITEM_KEY))
        .filter("null_fields > 0 OR prev_rows > 1 OR curr_rows > 1")
        .selectExpr(
            *ITEM_KEY,
            "null_fields",
            "prev_rows",
            "curr_rows",
            "prev_requests * if(curr_rows = 0, 1, curr_rows - curr_requests) AS closures_counted",
            "bigint(prev_requests > 0 AND curr_requests = 0) AS closures_expected",
        )
    )


def find_rekeyed_closures(
    before: DataFrame, after: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find removed requests whose case has a new request with the same entry time or filing number.

    These are probably key corrections, not closures. Candidates are counted per key, never paired.
    """
    combined = union_by_name(
        before.select(*ITEM_KEY, rules.is_request().alias("lost")),
        after.select(*ITEM_KEY, rules.is_request().alias("gained")),
    )
    unmatched = (
        combined.dropna(subset="case_id")
        .groupBy(*ITEM_KEY)
        .agg(bool_or("lost").alias("lost"), bool_or("gained").alias("gained"))
        .filter("(lost AND gained IS NULL) OR (gained AND lost IS NULL)")
    )
    unmatched = materialize(unmatched, "one-sided-items")
    removed = unmatched.filter("lost").select(*ITEM_KEY)
    for join_key, name in (("entry_ts", "same_entry"), ("filing_no", "same_filing")):
        added = unmatched.filter("gained").dropna(subset=join_key)
        candidates = added.groupBy("case_id", join_key).agg(count("*").alias(name))
        removed = null_safe_join(removed, candidates, ["case_id", join_key]).fillna(
            {name: 0}
        )
    return removed.filter("same_entry > 0 OR same_filing > 0")


def check_export_completeness(
    archive: Archive, min_row_ratio: float = 0.75
) -> DataFrame:
    """Classify each calendar day in the archive as ``ok``, ``missing`` or ``short``.

    An export is short if its row count is below ``min_row_ratio`` times the previous export's.
    """
    row_counts = archive.on_calendar(archive.rows.groupBy("snapshot_date").count())
    removed = archive.steps(archive.rows, ITEM_KEY, listed=lit(True)).filter(
        "NOT listed_next"
    )
    removed = archive.on_calendar(removed.groupBy("export_no").count(), by="export_no")
    metrics = union_by_name(
        row_counts.selectExpr("snapshot_date AS export_date", "count AS export_rows"),
        row_counts.selectExpr(
            "explode(sequence(date_add(snapshot_date, 1), next_date)) AS export_date",
            "count AS previous_rows",
        ),
        removed.selectExpr("next_date AS export_date", "count AS vanished_items"),
    )
    is_comparable = expr("export_rows > 0 AND previous_rows > 0")
    status = (
        when(col("export_rows") == 0, "missing")
        .when(col("export_rows") < col("previous_rows") * min_row_ratio, "short")
        .otherwise("ok")
    )
    return (
        metrics.groupBy("export_date")
        .agg(*(F.max(name).alias(name) for name in metrics.columns[1:]))
        .fillna({"export_rows": 0, "vanished_items": 0})
        .withColumn("vanished_items", when(is_comparable, col("vanished_items")))
        .withColumn("status", status)
    )


def sample_closures(
    closures: DataFrame, size: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Draw a reproducible audit sample of up to ``size`` closed cases per portfolio and day.

    Cases are ordered by the SHA-256 digest of ``<closed_date>|<case_id>``.
    """
    keys = ["portfolio", "closed_date"]
    cases = (
        rules.merge_portfolios(closures).select(*keys, "case_id").dropna().distinct()
    )
    digest = sha2(concat_ws("|", "closed_date", "case_id"), 256)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(digest))
    sample = cases.select(*keys, rank.alias("draw_no"), "case_id").filter(
        col("draw_no") <= size
    )
    return null_safe_join(
        sample, cases.groupBy(*keys).agg(count("*").alias("closed_cases")), keys
    )


def reconcile_follow_ups(
    archive: Archive, follow_ups: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a reconciliation status for each request ever finished or listed as followed up.

    The ledger does not validate the follow-up lists. Here, a follow-up counts only on or after the
    first day the backlog shows the request as finished. A request without one is ``waiting`` if
    the latest export still shows it as finished.
    """
    finished = archive.rows.filter(col("phase") == rules.finished_phase)
    events = union_by_name(
        finished.select(*REQUEST_KEY, "snapshot_date"), follow_ups
    ).dropna(subset="case_id")
    requests = events.groupBy(*REQUEST_KEY).agg(
        F.min("snapshot_date").alias("first_finished"),
        F.max("snapshot_date").alias("last_finished"),
        count("file_day").alias("listed_rows"),
        collect_set("file_day").alias("filed"),
    )
    first_filed = array_min(F.filter("filed", lambda day: day >= col("first_finished")))
    status = (
        when(isnull("first_finished"), "never_seen_finished")
        .when(isnotnull("first_filed"), "followed_up")
        .when(col("last_finished").isin(archive.days[-1:]), "waiting")
        .otherwise("left_without_follow_up")
    )
    requests = requests.withColumn("first_filed", first_filed).drop("filed")
    return requests.withColumn("status", status)


def _with_surviving_row(plan: DataFrame) -> DataFrame:
    """Select each row's slot key and ranking columns, with the slot's top-ranked values in ``kept``.

    A window needs only one shuffle but processes each slot in a single task. Hot keys therefore use
    an aggregation and a join instead, which can be distributed across tasks.
    """
    ranking_columns = ("row_seq", "phase", "due_date")
    df = plan.select(*PLAN_SLOT_KEY, *ranking_columns)
    is_hot_key = has_hot_key(df, PLAN_SLOT_KEY)

    window = Window.partitionBy(*PLAN_SLOT_KEY).orderBy(
        *map(desc_nulls_last, dedup_precedence())
    )
    top_row = struct(
        *(first(name).over(window).alias(name) for name in ranking_columns)
    )
    # Repartition first to keep the derived sort columns out of the shuffle.
    non_skewed = (
        df.filter(~is_hot_key).repartition(*PLAN_SLOT_KEY).withColumn("kept", top_row)
    )

    skewed = df.filter(is_hot_key)
    top_rows = skewed.groupBy(*PLAN_SLOT_KEY).agg(
        top_ranked_row(*ranking_columns).alias("kept")
    )
    return union_by_name(
        non_skewed, null_safe_join(skewed, top_rows, PLAN_SLOT_KEY, "inner")
    )


def _existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in df.columns]


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value in each column, including nulls, in a single scan."""
    column_name = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    has_value = " OR ".join(f"`{name}` IS NOT NULL" for name in columns)
    counts = (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(column_name.alias("column_name"), count("*").alias("holders"))
        .selectExpr("column_name", "holders", f"{has_value} AS has_value")
    )
    # Add a zero-count row per column so that an empty table's columns still appear in the result.
    one_row = df.sparkSession.range(1, numPartitions=1)
    return counts.union(
        one_row.select(explode(array_literal(columns)), lit(0), lit(False))
    )
