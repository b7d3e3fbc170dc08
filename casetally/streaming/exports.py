"""Streaming jobs that compare backlog exports as they arrive, in date order."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from casetally.functions.dates import is_in_dates
from casetally.operators.adherence import plan_adherence
from casetally.operators.archive import Archive, distinct_days
from casetally.operators.closures import tally_archive_closures
from casetally.operators.rows import expand_copies, union_by_name
from casetally.operators.work_plan import archive_status
from casetally.rules import DEFAULT_RULES, ITEM_KEY, Rules
from casetally.sources.ledger import Ledger
from casetally.sources.scratch import materialize, scratch_scope
from casetally.sources.tables import build_schema_ddl
from casetally.streaming.job import StreamJob


class ExportComparisonStream(StreamJob):
    """Base class for jobs that compare each incoming export with the previous one.

    An item missing from an export produces no event for its key, so keyed state cannot be used.
    Instead, each micro-batch saves its latest exports to a state table for the next one to join.
    They are evicted as soon as no batch, including a replayed one, can need them.
    """

    inputs = ("backlog_history",)

    def with_previous_export(self, batch: DataFrame, batch_id: int) -> Archive:
        """Return the batch's exports together with the most recent earlier export.

        If an export's files span two batches, the second gets that whole export and its
        predecessor again. Jobs overwrite the days they compute, which corrects partial results.
        """
        state = self.stored("recent_exports", build_schema_ddl(batch.columns))
        days = distinct_days(batch, "snapshot_date")
        if not days:
            return Archive(batch, days)
        prior_parts = {
            part: date.fromisoformat(part.split("_")[0])
            for part in state.parts()
            if not part.endswith(f"_{batch_id}")
        }
        if days[0] < max(prior_parts.values(), default=date.min):
            raise ValueError(f"The export of {days[0]} arrived after a later one")
        start_day = max(
            (day for day in prior_parts.values() if day < days[0]), default=days[0]
        )
        retained = {part for part, day in prior_parts.items() if day >= start_day}

        latest_df = batch.filter(is_in_dates("snapshot_date", days[-2:]))
        part_expr = concat_ws("_", "snapshot_date", lit(batch_id))
        new_parts = [f"{day}_{batch_id}" for day in days[-2:]]
        state.replace_parts(
            batch_id,
            latest_df,
            part_expr,
            prior_parts.keys() - retained,
            filled=new_parts,
        )
        return Archive(union_by_name(state.read(retained), batch), {start_day, *days})


class ClosureLedgerStream(ExportComparisonStream):
    """Writes each day's closures to a dedicated ledger when the next export arrives."""

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with _persist_batch(batch), scratch_scope(self.spark):
            archive = self.with_previous_export(batch, batch_id)
            if len(archive.days) > 1:
                # expand_copies reads its input twice, so materialize to avoid recomputing it.
                counts_df = materialize(
                    tally_archive_closures(archive, self.rules), "closures"
                )
                closures_df = expand_copies(counts_df)
                Ledger(self.spark, self.output).replace_days(
                    closures_df, archive.days[:-1]
                )

    def read(self) -> DataFrame:
        return Ledger(self.spark, self.output).read()


class TeamAdherenceStream(ExportComparisonStream):
    """Publishes each team's adherence to a static plan when the next export arrives."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        plan: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, output, rules)
        self.plan = plan
        self.scores = self.stored(
            "team_adherence",
            "team string, plan_date date, allocated bigint, closed bigint, adherence_pct double",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(*ITEM_KEY, "phase", "snapshot_date")

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with _persist_batch(batch):
            archive = self.with_previous_export(batch, batch_id)
            status_df = archive_status(self.plan, archive, self.rules)
            unchanged_df = self.read().filter(~archive.has_outcome("plan_date"))
            updated_df = plan_adherence(status_df, ("team", "plan_date"))
            self.scores.replace(batch_id, union_by_name(unchanged_df, updated_df))

    def read(self) -> DataFrame:
        return self.scores.read()


@contextmanager
def _persist_batch(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch to executor disk on first use, and unpersist it on exit.

    Spark does no predicate pushdown or column pruning into a micro-batch, so every use would read
    and validate all of its files again. A batch can be arbitrarily large, so none of it is cached
    in memory.
    """
    batch.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        batch.unpersist()
