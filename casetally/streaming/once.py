"""Jobs that pass something on exactly once, however often and however late it recurs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, datediff, struct, unix_date

from casetally.operators.backlog import is_overdue
from casetally.rules import ITEM_KEY, REQUEST_KEY
from casetally.sources.tables import build_schema_ddl
from casetally.streaming.job import StreamJob


class DeduplicationStream(StreamJob):
    """Appends each of ``keys`` once, with its earliest ``day`` and that day's greatest ``values``.

    Input arrives in order of ``day``. The state has no watermark, since a repeat may come at any
    time. ``dropDuplicates`` would pick any row of a batch that spans several days, and would
    shuffle every copy of a hot key. An aggregation instead keeps the first and the latest batch
    time at which a key was seen, and the key passes while the two are equal.
    """

    output_mode = "update"
    name: str
    schema: str
    keys: tuple[str, ...]
    day: str
    values: tuple[str, ...] = ()

    def prepare(self, rows: DataFrame) -> DataFrame:
        earliest = F.max(struct(-unix_date(self.day), self.day, *self.values))
        is_new = F.min("batch_time") == F.max("batch_time")
        return (
            rows.withColumn("batch_time", current_timestamp())
            .groupBy(*self.keys)
            .agg(earliest.alias("first"), is_new.alias("is_new"))
            .filter("is_new")
            .select(*self.keys, *(f"first.{name}" for name in (self.day, *self.values)))
        )

    def store_batch(self, batch: DataFrame, batch_no: int) -> None:
        table = self.stored(self.name, self.schema)
        if batch_no <= table.version():
            # A repeated batch must still be computed, because that is what saves its state.
            batch.write.save(format="noop", mode="append")
        else:
            table.append(batch_no, batch)

    def read(self) -> DataFrame:
        return self.stored(self.name, self.schema).read()


class FollowUpDedupStream(DeduplicationStream):
    """Passes each completed follow-up on once, with the first day on which it was listed."""

    inputs = ("follow_up_history",)
    name = "first_listings"
    keys = (*REQUEST_KEY, "assignee", "done_ts")
    day = "file_day"
    schema = build_schema_ddl([*keys, day])


class OverdueAlertStream(DeduplicationStream):
    """Raises one alert per open request and deadline, on the first export after the deadline."""

    inputs = ("backlog_history",)
    name = "alerts"
    keys = (*ITEM_KEY, "due_date")
    day = "alert_date"
    values = ("days_overdue", "assignee")
    schema = (
        f"{build_schema_ddl(keys)}, alert_date date, days_overdue int, assignee string"
    )

    def prepare(self, rows: DataFrame) -> DataFrame:
        overdue = (
            self.rules.case_requests(rows)
            .filter(is_overdue())
            .withColumn("days_overdue", datediff("snapshot_date", "due_date"))
            .withColumnRenamed("snapshot_date", "alert_date")
        )
        return super().prepare(overdue)
