"""Reassign requests that would miss their deadline to teammates with spare capacity.

Days are counted in working days from the plan day. A request's ``due_day`` is the last day on
which it is on time, or 0 if it is already overdue. Each iteration selects a team's smallest cases
that can still be placed and splits each teammate's spare capacity into slots of that size. Cases
and slots are numbered consecutively within the team and joined on that number. This avoids a cross
join with teammates, and neither a team's nor an assignee's rows have to fit in a single task.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    greatest,
    lag,
    lit,
    mode,
)

from casetally.functions.dates import working_days_until
from casetally.operators.joins import null_safe_join
from casetally.operators.rows import (
    add_row_number_per_key,
    replicate_rows,
    union_by_name,
)
from casetally.operators.scheduling import (
    compute_daily_capacities,
    get_open_requests,
    schedule_requests,
    with_capacity,
)
from casetally.rules import DEFAULT_RULES, ITEM_KEY, Rules
from casetally.sources.scratch import materialize

# A bundle is one assignee's requests for one case. It is always reassigned as a unit.
_BUNDLE_KEYS = ("assignee", "case_id")


def rebalance(
    backlog: DataFrame, plan: DataFrame, day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every open request with its ``new_assignee`` and its old and new scheduled dates.

    - Requests stay within their team, and a case is never split further than it already is.
    - Reassigned requests are on time afterwards, and no on-time request becomes late.
    - Only cases with a request that would be late are reassigned, and only as many as needed to
      cover their assignee's capacity shortfall. Cases that are already overdue are not reassigned.
    - No case stays late if a teammate has capacity for all of it by its earliest deadline.
    """
    capacities = materialize(compute_daily_capacities(plan, day, rules), "capacities")
    by_assignee = backlog.dropna(subset=["assignee", "team"]).groupBy("assignee")
    staff = with_capacity(
        by_assignee.agg(mode("team", deterministic=True).alias("team")), capacities
    )

    schedule = schedule_requests(
        get_open_requests(backlog, rules), capacities, day
    ).drop("daily_capacity")
    schedule = schedule.withColumn("due_day", working_days_until(day, "due_date"))
    schedule = materialize(_rename_outcome_columns(schedule, "before"), "queues")

    reassigned = _apply_reassignments(
        schedule, _plan_reassignments(schedule, materialize(staff, "staff"))
    )
    return _rename_outcome_columns(
        schedule_requests(reassigned, capacities, day), "after"
    ).selectExpr(
        "team",
        "old_assignee AS assignee",
        *ITEM_KEY,
        "due_date",
        "assignee AS new_assignee",
        "receiver IS NOT NULL AS handed_over",
        "date_before",
        "date_after",
        "missed_before",
        "missed_after",
    )


def _rename_outcome_columns(schedule: DataFrame, suffix: str) -> DataFrame:
    renames = {"proposed_date": f"date_{suffix}", "misses_deadline": f"missed_{suffix}"}
    return schedule.withColumnsRenamed(renames)


def _apply_reassignments(schedule: DataFrame, bundles: DataFrame) -> DataFrame:
    return (
        null_safe_join(
            schedule,
            bundles.select(*_BUNDLE_KEYS, "receiver").dropna(subset="receiver"),
            _BUNDLE_KEYS,
        )
        .withColumnRenamed("assignee", "old_assignee")
        .withColumn("assignee", coalesce("receiver", "old_assignee"))
    )


def _plan_reassignments(schedule: DataFrame, staff: DataFrame) -> DataFrame:
    """Return late bundles, with a ``receiver`` if reassigned. Each iteration moves at least one."""
    bundles = _find_late_bundles(schedule).withColumn(
        "receiver", lit(None).cast("string")
    )
    while True:
        bundles = materialize(bundles, "bundles")
        forecast = materialize(
            _forecast_capacity(_apply_reassignments(schedule, bundles), staff),
            "outlook",
        )
        to_move = materialize(
            _select_bundles_to_move(bundles.filter("receiver IS NULL"), forecast),
            "next-to-move",
        )
        if to_move.isEmpty():
            return bundles
        assigned = null_safe_join(
            bundles, _assign_bundles(to_move, forecast), _BUNDLE_KEYS
        )
        bundles = assigned.withColumn("receiver", coalesce("receiver", "taker")).drop(
            "taker"
        )


def _find_late_bundles(schedule: DataFrame) -> DataFrame:
    """Find late bundles eligible for reassignment. A bundle is due when its earliest request is."""
    return (
        schedule.groupBy(*_BUNDLE_KEYS)
        .agg(
            count("*").alias("size"),
            F.min("due_day").alias("due_day"),
            F.max("team").alias("team"),
            expr("min(team) = max(team) AND count(team) = count(*)").alias(
                "in_one_team"
            ),
            bool_or("missed_before").alias("late"),
        )
        .filter("late AND in_one_team AND due_day > 0")
        .drop("late", "in_one_team")
    )


def _forecast_capacity(schedule: DataFrame, staff: DataFrame) -> DataFrame:
    """Forecast each assignee's capacity shortfall on every due day in their team.

    ``shortfall`` is the maximum excess of cumulative due work over capacity on that day or later.
    A negative value is spare capacity that can be used by that day without making anything late.
    """
    dated_requests = schedule.dropna(subset="due_day")
    team_days = dated_requests.groupBy("team").agg(collect_set("due_day").alias("days"))
    day_spine = null_safe_join(staff, team_days, ["team"]).selectExpr(
        "assignee", "explode(days) AS due_day"
    )
    workload = union_by_name(
        dated_requests.select("assignee", "due_day", "case_id"), day_spine
    )
    workload = workload.groupBy("assignee", "due_day").agg(
        count("case_id").alias("due")
    )

    asc_window = Window.partitionBy("assignee").orderBy("due_day")
    desc_window = Window.partitionBy("assignee").orderBy(desc("due_day"))
    return (
        workload.join(staff, "assignee")
        .withColumn(
            "excess", F.sum("due").over(asc_window) - expr("daily_capacity * due_day")
        )
        .withColumn("shortfall", F.max("excess").over(desc_window))
        .select("team", "assignee", "due_day", "shortfall")
    )


def _select_bundles_to_move(bundles: DataFrame, forecast: DataFrame) -> DataFrame:
    """Select each team's smallest bundles among those needed to cover an assignee's shortfall.

    Bundles that fit a teammate's spare capacity are taken in deadline order until it is covered.
    """
    max_spare_capacity = forecast.groupBy("team", "due_day").agg(
        (-F.min("shortfall")).alias("room")
    )
    candidates = null_safe_join(
        bundles, forecast.drop("team"), ["assignee", "due_day"]
    ).filter("shortfall > 0")
    candidates = null_safe_join(
        candidates, max_spare_capacity, ["team", "due_day"]
    ).filter("size <= room")
    requests = candidates.withColumn("turn", expr("explode(sequence(1, size))"))
    order_by = ["due_day", "size", "case_id", "turn"]
    numbered = add_row_number_per_key(requests, ["assignee"], order_by, "given")
    required_bundles = numbered.filter("turn = 1 AND given <= shortfall")
    min_sizes = required_bundles.groupBy("team").agg(F.min("size").alias("size"))
    selected = null_safe_join(
        required_bundles, min_sizes, ["team", "size"], "left_semi"
    )
    return selected.select(*_BUNDLE_KEYS, "team", "due_day", "size")


def _assign_bundles(bundles: DataFrame, forecast: DataFrame) -> DataFrame:
    """Assign as many bundles as possible to a ``taker`` with a free slot by their due day.

    A team's bundles all have the same size, so filling the earliest slots in deadline order is
    optimal. The number left unassigned by a given day is the running maximum of cumulative demand
    minus cumulative supply, floored at zero.
    """
    bundle_counts = bundles.groupBy("team", "size").count()
    cumulative_slots = expr("least(greatest(-shortfall, 0) DIV size, count)")
    new_slots = cumulative_slots - lag(cumulative_slots, 1, 0).over(
        Window.partitionBy("assignee").orderBy("due_day")
    )
    availability = null_safe_join(
        forecast, bundle_counts, ["team"], "inner"
    ).withColumn("slots", new_slots)
    slots = replicate_rows(availability.filter("slots > 0"), col("slots"), "turn")
    slots = add_row_number_per_key(
        slots, ["team"], ["due_day", "assignee", "turn"], "slot"
    )
    bundles = add_row_number_per_key(
        bundles, ["team", "due_day"], _BUNDLE_KEYS, "place"
    )

    day_window = Window.partitionBy("team").orderBy("due_day")
    unmet_demand = greatest(F.max(expr("demand - supply")).over(day_window), lit(0))
    quotas = (
        union_by_name(bundles, slots)
        .groupBy("team", "due_day")
        .agg(count("place").alias("wanted"), count("slot").alias("offered"))
        .withColumn("demand", F.sum("wanted").over(day_window))
        .withColumn("supply", F.sum("offered").over(day_window))
        .withColumn("last_slot", col("demand") - unmet_demand)
        .withColumn("taken", lag("last_slot", 1, 0).over(day_window))
    )
    assigned = (
        null_safe_join(bundles, quotas, ["team", "due_day"])
        .withColumn("slot", expr("taken + place"))
        .filter("slot <= last_slot")
    )
    slot_owners = slots.selectExpr("team", "slot", "assignee AS taker")
    return assigned.join(slot_owners, ["team", "slot"]).select(*_BUNDLE_KEYS, "taker")
