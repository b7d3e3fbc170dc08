"""Markov chain projection of backlog counts by phase."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from casetally.operators.archive import Archive
from casetally.operators.backlog import GONE, phase_counts, phase_transitions
from casetally.operators.joins import null_safe_join
from casetally.operators.rows import union_by_name
from casetally.sources.scratch import materialize


def project_phases(
    backlog: DataFrame,
    archive: Archive,
    steps: int = 30,
    max_local_rates: int = 100_000,
) -> DataFrame:
    """Project ``expected_items`` per phase for the next ``steps`` exports, assuming no arrivals.

    Spark aggregates the archive to one transition rate per pair of phases. With at most
    ``max_local_rates`` rates, the projection runs on the driver in NumPy; otherwise each step
    is a join.
    """
    chain = materialize(_build_markov_chain(backlog, archive), "phase-rates")
    rates = chain.limit(max_local_rates + 1).toArrow()
    if rates.num_rows > max_local_rates:
        return _project_with_joins(chain, steps)
    return backlog.sparkSession.createDataFrame(_project_in_memory(rates, steps))


def _build_markov_chain(backlog: DataFrame, archive: Archive) -> DataFrame:
    """Return each ``phase``, its current ``items`` and the ``share`` that moves to ``to_phase``.

    A phase with no observed outgoing transitions or self-transitions is an absorbing state.
    """
    rates = phase_transitions(archive).selectExpr(
        "from_phase AS phase", "to_phase", "share"
    )
    latest_export = archive.rows.filter(
        col("snapshot_date") == max(archive.days, default=None)
    )
    phases = union_by_name(
        phase_counts(backlog),
        phase_counts(latest_export).drop("items"),
        backlog.sparkSession.range(1, numPartitions=1).select(lit(GONE).alias("phase")),
    )
    phases = phases.groupBy("phase").agg(F.sum("items").alias("items"))
    return rates.join(phases, "phase", "full").selectExpr(
        "phase",
        "double(coalesce(items, 0)) AS items",
        "coalesce(to_phase, phase) AS to_phase",
        "coalesce(share, 1) AS share",
    )


def _project_in_memory(rates: pa.Table, steps: int) -> pa.Table:
    phases = rates["phase"].unique()
    source, target = (
        pc.index_in(rates[name], phases).to_numpy() for name in ("phase", "to_phase")
    )
    counts = np.zeros((steps + 1, len(phases)))
    counts[0, source] = rates["items"].to_numpy()
    for step in range(steps):
        np.add.at(
            counts[step + 1], target, counts[step, source] * rates["share"].to_numpy()
        )
    return pa.table(
        {
            "step_no": np.repeat(np.arange(1, steps + 1, dtype=np.int32), len(phases)),
            "phase": phases.take(np.tile(np.arange(len(phases)), steps)),
            "expected_items": counts[1:].ravel(),
        }
    )


def _project_with_joins(chain: DataFrame, steps: int) -> DataFrame:
    counts = chain.selectExpr("phase", "items AS expected_items").distinct()
    projections = []
    for step in range(1, steps + 1):
        inflows = null_safe_join(chain, counts, ["phase"]).groupBy(
            col("to_phase").alias("phase")
        )
        counts = inflows.agg(expr("sum(expected_items * share) AS expected_items"))
        counts = materialize(counts, "phase-amounts")
        projections.append(counts.select(lit(step).alias("step_no"), "*"))
    return union_by_name(*projections)
