"""The archive of daily backlog exports, with key tracking across consecutive exports."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, explode, expr, when

from casetally.functions.dates import is_in_dates

# Each bitmask covers this many exports plus the next one, using all 63 non-sign bits of a bigint.
EXPORTS_PER_BLOCK = 62


def distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates, ascending. The result size is bounded by the date range."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


class Archive:
    """Backlog rows dated by ``snapshot_date``, together with their export calendar.

    Days without an export are skipped: the export after Thursday's may be Saturday's. ``days``
    holds the export dates in ascending order, inferred from the rows if not provided.
    """

    def __init__(self, rows: DataFrame, days: Iterable[date] | None = None):
        self.rows = rows
        self.days = (
            distinct_days(rows, "snapshot_date") if days is None else sorted(days)
        )

    def covering(self, start: date, end: date) -> "Archive":
        """Return the exports from ``start`` to ``end``, plus the next for the last day's outcome."""
        days = [day for day in self.days if start <= day <= end]
        days += [day for day in self.days if day > end][:1]
        return Archive(self.rows.filter(is_in_dates("snapshot_date", days)), days)

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per export: zero-based ``export_no``, ``snapshot_date`` and ``next_date``."""
        columns = {
            "export_no": pa.array(range(len(self.days)), pa.int32()),
            "snapshot_date": pa.array(self.days, pa.date32()),
            "next_date": pa.array([*self.days, None][1:], pa.date32()),
        }
        return self.rows.sparkSession.createDataFrame(pa.table(columns))

    def has_outcome(self, column: str) -> Column:
        """Check whether a date's outcome is known: it has an export, and a later export exists."""
        return is_in_dates(column, self.days[:-1])

    def on_calendar(self, df: DataFrame, by: str = "snapshot_date") -> DataFrame:
        """Join ``df`` to the export calendar on ``snapshot_date`` or ``export_no``."""
        return df.join(broadcast(self.calendar), by)

    def steps(self, df: DataFrame, keys: Sequence[str], **flags: Column) -> DataFrame:
        """Evaluate ``flags`` for each key across every pair of consecutive exports.

        A flag is set for a key in an export if any of its rows there meets the flag's condition.
        The result has the keys, ``export_no`` and, per flag, ``<flag>`` and ``<flag>_next``.
        Pairs with no flag set are omitted.
        """
        transitions = self.unpack(self.pack(df, keys, **flags), *flags)
        return transitions.filter(col("export_no") < len(self.days) - 1)

    def pack(self, df: DataFrame, keys: Sequence[str], **flags: Column) -> DataFrame:
        """Aggregate ``df`` to one row per key and ``block`` of exports, with a bitmask per flag.

        Bit ``n`` represents export ``block + n``. This needs one hash aggregation and no sort or
        self-join, and hot keys are partially aggregated before the shuffle. Blocks overlap by one
        export so that any two consecutive exports share a block.
        """
        size = EXPORTS_PER_BLOCK
        block_starts = (
            f"sequence((export_no - 1) div {size} * {size}, export_no, {size})"
        )
        bit = expr("shiftleft(1L, int(export_no - block))")
        masks = [
            bit_or(when(cond, bit).otherwise(0)).alias(flag)
            for flag, cond in flags.items()
        ]
        exploded = self.on_calendar(df).withColumn("block", explode(expr(block_starts)))
        return exploded.groupBy(*keys, "block").agg(*masks)

    def unpack(self, packed: DataFrame, *flags: str) -> DataFrame:
        """Expand bitmasks to one row per export where a flag is set in that export or the next."""
        size = max(1, min(EXPORTS_PER_BLOCK, len(self.days)))
        columns = {"export_no": expr("int(block + _bit)")}
        for flag in flags:
            columns[flag] = expr(f"getbit({flag}, _bit) = 1")
            columns[f"{flag}_next"] = expr(f"getbit({flag}, _bit + 1) = 1")
        return (
            packed.withColumn("_bit", explode(expr(f"sequence(0, {size - 1})")))
            .filter(f"shiftright({' | '.join(flags)}, _bit) & 3 != 0")
            .withColumns(columns)
            .drop("block", "_bit")
        )

    def runs(self, packed: DataFrame, flag: str) -> DataFrame:
        """Convert bitmasks to one row per run of consecutive flagged exports within a block.

        A run spans ``[valid_from, valid_to)``. ``valid_to`` is null if it includes the last export.
        """
        size = EXPORTS_PER_BLOCK
        run_starts = (
            packed.withColumn("_bit", explode(expr(f"sequence(0, {size - 1})")))
            .filter(f"getbit({flag} & ~shiftleft({flag}, 1), _bit) = 1")
            .withColumn("_rest", expr(f"shiftright({flag} & {(1 << size) - 1}, _bit)"))
            .withColumn("export_no", expr("block + _bit"))
        )
        run_length = expr("bit_count(_rest & ~(_rest + 1))")
        run_ends = (
            self.on_calendar(run_starts, by="export_no")
            .withColumnRenamed("snapshot_date", "valid_from")
            .withColumn("export_no", col("export_no") + run_length - 1)
            .drop("next_date", "block", flag, "_bit", "_rest")
        )
        runs = self.on_calendar(run_ends, by="export_no").withColumnRenamed(
            "next_date", "valid_to"
        )
        return runs.drop("export_no", "snapshot_date")

    def outcome_mask(self) -> Column:
        """Return a bitmask of a block's exports that have a later export, without the overlap bit."""
        last_index = len(self.days) - 1
        return expr(
            f"shiftleft(1L, int(least({EXPORTS_PER_BLOCK}, {last_index} - block))) - 1"
        )
