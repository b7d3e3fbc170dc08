"""Backlog changes over time: inflow and outflow, aging, phase transitions and reopened requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc_nulls_last,
    equal_null,
    explode,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from casetally.operators.archive import Archive
from casetally.operators.rows import union_by_name
from casetally.rules import DEFAULT_RULES, ITEM_KEY, Rules

# An item's phase and owner. Duplicates within an export resolve to the maximum of this tuple.
ASSIGNMENT_COLUMNS = ("phase", "assignee", "team")
# Sentinel states for an item with a null phase and for one that is no longer in the export.
BLANK = "(blank)"
GONE = "(gone)"

_SALT_BUCKETS = 1024


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each item in two exports as new, gone, phase_changed, reassigned or unchanged."""
    combined = union_by_name(
        before.select(*ITEM_KEY, struct(*ASSIGNMENT_COLUMNS).alias("before")),
        after.select(*ITEM_KEY, struct(*ASSIGNMENT_COLUMNS).alias("after")),
    )
    pairs = combined.groupBy(*ITEM_KEY).agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    change_type = (
        when(isnull("before"), "new")
        .when(isnull("after"), "gone")
        .when(~equal_null("before.phase", "after.phase"), "phase_changed")
        .when(~equal_null("before", "after"), "reassigned")
        .otherwise("unchanged")
    )
    value_columns = [
        col(f"{side}.{name}").alias(f"{name}_{side}")
        for name in ("phase", "team", "assignee")
        for side in ("before", "after")
    ]
    return pairs.select(*ITEM_KEY, change_type.alias("change_type"), *value_columns)


def flow_balance(archive: Archive, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute opening, inflow, outflow and closing request counts per portfolio between exports."""
    requests = archive.rows.filter(rules.is_request()).dropna(subset="portfolio")
    balance = (
        archive.steps(
            rules.merge_portfolios(requests), ["portfolio", *ITEM_KEY], held=lit(True)
        )
        .groupBy("export_no", "portfolio")
        .agg(
            count_if("held").alias("opening"),
            count_if(~col("held")).alias("inflow"),
            count_if(~col("held_next")).alias("outflow"),
            count_if("held_next").alias("closing"),
        )
    )
    return archive.on_calendar(balance, by="export_no").select(
        "snapshot_date",
        "portfolio",
        "next_date",
        "opening",
        "inflow",
        "outflow",
        "closing",
    )


def aging(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count open and overdue request rows per export, portfolio and age band (days since entry)."""
    age_days = datediff("snapshot_date", "entry_ts")
    age_band = (
        when(age_days > 90, "91+")
        .when(age_days > 30, "31-90")
        .when(age_days > 7, "8-30")
        .when(age_days >= 0, "0-7")
        .otherwise("unknown")
    )
    return (
        rules.merge_portfolios(rules.case_requests(history).dropna(subset="portfolio"))
        .groupBy("snapshot_date", "portfolio", age_band.alias("age_band"))
        .agg(
            count("*").alias("open_rows"), count_if(is_overdue()).alias("overdue_rows")
        )
    )


def is_overdue() -> Column:
    """Check whether a row is past its due date as of the snapshot date."""
    return col("due_date") < col("snapshot_date")


def phase_counts(export: DataFrame) -> DataFrame:
    """Count ``items`` per ``phase``, using the maximum phase for items that have several."""
    states = export.groupBy(*ITEM_KEY).agg(
        coalesce(F.max("phase"), lit(BLANK)).alias("phase")
    )
    return states.groupBy("phase").agg(count("*").alias("items"))


def build_state_bitmasks(archive: Archive, columns: Sequence[str]) -> DataFrame:
    """Build ``listed``, an export presence bitmask per item, block and state (``columns`` values).

    Duplicates within an export resolve to the maximum state, so an item's masks are disjoint and it
    has at most one mask per bit in a block. A hot key can have any number of states, so they are
    deduplicated in two stages: first within salted buckets, then across buckets.
    """
    packed = archive.pack(archive.rows, [*ITEM_KEY, *columns], listed=lit(True))
    candidates = _deduplicate_state_bitmasks(
        packed, columns, pmod(xxhash64(*columns), _SALT_BUCKETS)
    )
    return _deduplicate_state_bitmasks(candidates, columns)


def _deduplicate_state_bitmasks(
    packed: DataFrame, columns: Sequence[str], *salt: Column
) -> DataFrame:
    """Clear bits that are also set for a higher-ranked state of the item, and drop empty masks."""
    preceding_window = (
        Window.partitionBy(*ITEM_KEY, "block", *salt)
        .orderBy(*map(desc_nulls_last, columns))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    higher_ranked_mask = coalesce(bit_or("listed").over(preceding_window), lit(0))
    remaining_mask = col("listed").bitwiseAND(bitwise_not(higher_ranked_mask))
    return packed.withColumn("listed", remaining_mask).filter("listed != 0")


def phase_transitions(archive: Archive) -> DataFrame:
    """Count phase transitions between consecutive exports, including self-transitions.

    An item's transition count is the number of bits set in both the source phase's mask and the
    target phase's mask shifted by one export.
    """
    item_window = Window.partitionBy(*ITEM_KEY, "block")
    states = build_state_bitmasks(archive, ["phase"]).fillna({"phase": BLANK})
    absent_mask = bitwise_not(bit_or("listed").over(item_window))
    targets = array_append(
        collect_list(struct("phase", "listed")).over(item_window),
        struct(lit(GONE).alias("phase"), absent_mask.alias("listed")),
    )
    source_mask = col("listed").bitwiseAND(archive.outcome_mask())
    transition_count = bit_count(source_mask.bitwiseAND(shiftright("target.listed", 1)))
    return (
        states.withColumn("targets", targets)
        .withColumn("target", explode("targets"))
        .groupBy(
            col("phase").alias("from_phase"), col("target.phase").alias("to_phase")
        )
        .agg(F.sum(transition_count).alias("moves"))
        .filter("moves > 0")
        .withColumn(
            "share",
            col("moves") / F.sum("moves").over(Window.partitionBy("from_phase")),
        )
    )


def find_reopened_requests(archive: Archive, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return a row for each time an item left the request phase and later re-entered it.

    ``vanished`` is true if it was absent from all exports in between, suggesting a faulty export.
    """
    df = archive.rows.dropna(subset="case_id")
    transitions = archive.steps(
        df, ITEM_KEY, request=rules.is_request(), listed=lit(True)
    )
    changes = transitions.filter("request != request_next OR listed != listed_next")

    running_window = Window.partitionBy(*ITEM_KEY).orderBy("export_no")
    last_seen = {
        "left_after": F.max(when(col("request"), col("snapshot_date"))).over(
            running_window
        ),
        "last_listed": F.max(when(col("listed"), col("snapshot_date"))).over(
            running_window
        ),
    }
    return (
        archive.on_calendar(changes, by="export_no")
        .withColumns(last_seen)
        .filter("request_next AND left_after IS NOT NULL")
        .select(
            *ITEM_KEY,
            "left_after",
            col("next_date").alias("back_on"),
            datediff("next_date", "left_after").alias("days_away"),
            (col("last_listed") == col("left_after")).alias("vanished"),
        )
    )
