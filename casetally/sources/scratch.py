"""Working space in the cluster's shared checkpoint folder, which outlives any executor."""

import gc
import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from casetally.sources import files

LOCAL_SCRATCH_ENV_VAR = "CASETALLY_SCRATCH_DIR"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar(
    "scratch tables of the innermost scope"
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path below ``spark.checkpoint.dir``, grouped by application for easy expiry.

    Only a local session may leave that setting out. It then works in the folder that the
    environment variable ``CASETALLY_SCRATCH_DIR`` names, or else in its warehouse.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return f"{root.rstrip('/')}/casetally/{context.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return that table, free of lineage."""
    return _store(rows, label, _scoped_scratch_paths.get([]))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the tables that :func:`materialize` has made within it.

    Results that are needed afterwards must be stored before the block ends.
    """
    made: list[str] = []
    token = _scoped_scratch_paths.set(made)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for table in made:
            system, path = files.get_fs_and_path(spark, table)
            system.delete(path, True)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function of a DataFrame so that only its materialized result stays on disk.

    The step's own scratch tables are removed. Spark frees shuffle files once their plans are
    garbage collected, so a collection is asked for before the next step needs the room.
    """

    @wraps(step)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        callers_tables = _scoped_scratch_paths.get([])
        with scratch_scope(spark):
            result = step(rows, *arguments, **options)
            result = _store(result, step.__name__.strip("_"), callers_tables)
        gc.collect()
        spark._jvm.System.gc()
        return result

    return run


def _store(rows: DataFrame, label: str, made: list[str]) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    made.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
