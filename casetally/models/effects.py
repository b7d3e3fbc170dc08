"""Ridge regression on categorical factors, one of which may have unbounded cardinality.

The model is ``target = mean + the effect of each factor's level``. The number of assignees grows
with the data, so their effects are stored in a table, whereas MLlib would keep a coefficient
vector in a single process.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from casetally.functions.constants import array_literal
from casetally.operators.joins import null_safe_join
from casetally.operators.rows import union_by_name
from casetally.sources import files
from casetally.sources.parquet import overwrite_table
from casetally.sources.scratch import materialize

LEVEL_KEYS = ("factor", "factor_value")

_MEAN = "overall-mean"
_STORED_SCHEMA = "factor_value string, effect double"
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-11


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. ``levels`` has factor, factor_value, observations and effect."""

    mean: float | None
    levels: DataFrame

    def save(self, path: str) -> None:
        """Write the model as a table partitioned by factor, with an extra partition for the mean."""
        mean_df = self.levels.sparkSession.range(1, numPartitions=1).select(
            lit(_MEAN).alias("factor"), lit(self.mean).cast("double").alias("effect")
        )
        overwrite_table(
            union_by_name(self.levels, mean_df), path, partition_by="factor"
        )


def fit(
    df: DataFrame,
    target: Column,
    factors: Sequence[str],
    penalty: float = 10.0,
    max_direct_levels: int = 512,
) -> EffectsModel:
    """Minimize the sum of squared errors plus ``penalty`` times the sum of squared effects.

    Expects two or more ``factors``, with the highest-cardinality one first; null is treated as a
    regular level. If the other factors have at most ``max_direct_levels`` levels in total, the
    system is solved directly in a fixed number of passes. Otherwise it is solved iteratively.
    """
    cells = df.groupBy(*(col(name).cast("string").alias(name) for name in factors)).agg(
        count("*").alias("observations"), F.sum(target.cast("double")).alias("amount")
    )
    cells = materialize(cells, "cells")
    n_observations, target_sum = cells.agg(
        F.sum("observations"), F.sum("amount")
    ).first()
    if not n_observations:
        return EffectsModel(
            None,
            _aggregate_by_level(cells, factors).withColumnRenamed("amount", "effect"),
        )
    mean = target_sum / n_observations
    cells = cells.withColumn("amount", col("amount") - col("observations") * mean)

    minor_levels = (
        _aggregate_by_level(cells, factors[1:])
        .drop("amount")
        .limit(max_direct_levels + 1)
        .toArrow()
    )
    if minor_levels.num_rows > max_direct_levels:
        return EffectsModel(mean, _solve_by_conjugate_gradient(cells, factors, penalty))
    return EffectsModel(
        mean, _solve_by_elimination(cells, factors, minor_levels, penalty)
    )


def predict(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add predictions from the model stored at ``path``; null if its training set was empty.

    Unseen levels have zero effect. Each factor is read from its own partition directory, so Spark
    knows its size and broadcasts only the small ones.
    """
    reader = df.sparkSession.read.schema(_STORED_SCHEMA)
    factor_tables = {
        partition_dir.removeprefix("factor="): reader.parquet(f"{path}/{partition_dir}")
        for partition_dir in files.find(df.sparkSession, path, "factor=*")
    }
    mean = lit(factor_tables.pop(_MEAN).first().effect).cast("double")
    return _add_factor_terms(
        df.withColumn(output_col, mean), factor_tables, "effect", output_col
    )


def _add_factor_terms(
    df: DataFrame, factor_tables: Mapping[str, DataFrame], term_col: str, total_col: str
) -> DataFrame:
    """Look up ``term_col`` for the row's level of each factor and add it to ``total_col``."""
    for factor, table in factor_tables.items():
        keyed = df.withColumn("factor_value", col(factor).cast("string"))
        df = (
            null_safe_join(
                keyed, table.select("factor_value", term_col), ["factor_value"]
            )
            .withColumn(total_col, col(total_col) + coalesce(term_col, lit(0.0)))
            .drop("factor_value", term_col)
        )
    return df


def _aggregate_by_level(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    measures = ["observations", "amount"]
    levels = cells.unpivot(measures, list(factors), *LEVEL_KEYS).groupBy(*LEVEL_KEYS)
    return levels.agg(*(F.sum(name).alias(name) for name in measures))


def _solve_by_elimination(
    cells: DataFrame, factors: Sequence[str], minor_levels: pa.Table, penalty: float
) -> DataFrame:
    """Solve for the few ``minor_levels``, then back-substitute for the first (major) factor.

    Each row has one level of the major factor, so that factor's block of the normal equations is
    diagonal and can be eliminated level by level. The resulting Schur complement is a weighted
    sum of outer products: one added per cell, and one subtracted per eliminated level. Each vector
    holds the observation count per minor level, followed by the target sum.
    """
    major_factor = factors[0]
    size = minor_levels.num_rows
    level_indices = [_level_index(name, minor_levels) for name in factors[1:]]
    indexed_cols = [(index, "observations") for index in level_indices] + [
        (lit(size), "amount")
    ]
    entries = [
        struct(index.alias("at"), col(name).cast("double").alias("of"))
        for index, name in indexed_cols
    ]
    cell_vectors = cells.withColumn("entries", array(*entries))
    major_vectors = (
        cell_vectors.select(major_factor, "observations", inline("entries"))
        .groupBy(major_factor, "at")
        .agg(F.sum("of").alias("of"), F.sum("observations").alias("observations"))
        .groupBy(major_factor)
        .agg(
            collect_list(struct("at", "of")).alias("entries"),
            (-1 / (F.max("observations") + penalty)).alias("weight"),
        )
    )
    vectors = union_by_name(
        cell_vectors.withColumn("weight", 1 / col("observations")), major_vectors
    )
    system = _sum_of_outer_products(vectors, size + 1)
    effects = np.linalg.solve(
        system[:size, :size] + penalty * np.eye(size), system[:size, size]
    )

    effect_lookup = array_literal(effects.tolist(), "double")
    residual = col("amount") - col("observations") * sum(
        effect_lookup[index] for index in level_indices
    )
    major_effects = _aggregate_by_level(
        cells.withColumn("amount", residual), [major_factor]
    )
    major_effects = major_effects.withColumn(
        "effect", col("amount") / (col("observations") + penalty)
    )
    minor_effects = cells.sparkSession.createDataFrame(
        minor_levels.append_column("effect", pa.array(effects))
    )
    return union_by_name(major_effects.drop("amount"), minor_effects)


def _level_index(factor: str, minor_levels: pa.Table) -> Column:
    """Return the row index in ``minor_levels`` of a cell's level of ``factor``."""
    levels = enumerate(minor_levels.to_pylist())
    index_by_value = {
        level["factor_value"]: index
        for index, level in levels
        if level["factor"] == factor
    }
    null_index = lit(index_by_value.pop(None, None))
    index_map = map_from_arrays(
        array_literal(index_by_value), array_literal(index_by_value.values(), "int")
    )
    return coalesce(index_map[col(factor)], null_index)


def _sum_of_outer_products(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum each sparse vector's outer product with itself, scaled by ``weight``."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            row_indices = batch["entries"].value_parent_indices()
            entries = batch["entries"].flatten()
            dense = np.zeros((batch.num_rows, size))
            dense[row_indices.to_numpy(), entries.field("at").to_numpy()] = (
                entries.field("of")
            )
            total += (dense.T * batch["weight"].to_numpy()) @ dense
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"at": nonzero_indices, "value": total.flat[nonzero_indices]}
        )

    partial_sums = vectors.select("entries", "weight").mapInArrow(
        compute_partial_sums, "at bigint, value double"
    )
    sums = partial_sums.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    matrix = np.zeros((size, size))
    matrix.flat[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return matrix


def _solve_by_conjugate_gradient(
    cells: DataFrame, factors: Sequence[str], penalty: float
) -> DataFrame:
    """Run preconditioned conjugate gradient, storing each vector as a column of the level table."""
    preconditioned_residual = col("residual") / (col("observations") + penalty)
    error_expr = F.sum(col("residual") * preconditioned_residual)
    state = _aggregate_by_level(cells, factors).withColumnRenamed("amount", "residual")
    state = materialize(
        state.withColumns({"effect": lit(0.0), "direction": preconditioned_residual}),
        "levels",
    )
    error = initial_error = state.agg(error_expr).first()[0]
    for _ in range(_MAX_ITERATIONS):
        if error <= _TOLERANCE**2 * initial_error:
            return state.select(*LEVEL_KEYS, "observations", "effect")
        factor_tables = {name: state.filter(col("factor") == name) for name in factors}
        product = _add_factor_terms(
            cells.withColumn("amount", lit(0.0)), factor_tables, "direction", "amount"
        )
        product = _aggregate_by_level(
            product.withColumn("amount", expr("amount * observations")), factors
        )
        state = materialize(
            null_safe_join(state, product.drop("observations"), LEVEL_KEYS), "levels"
        )

        regularized_product = col("amount") + penalty * col("direction")
        step_size = (
            error / state.agg(F.sum(col("direction") * regularized_product)).first()[0]
        )
        state = (
            state.withColumn("effect", col("effect") + step_size * col("direction"))
            .withColumn("residual", col("residual") - step_size * regularized_product)
            .drop("amount")
        )
        previous_error = error
        error = state.agg(error_expr).first()[0]
        state = state.withColumn(
            "direction",
            preconditioned_residual + error / previous_error * col("direction"),
        )
    raise ArithmeticError(
        f"The effects did not converge in {_MAX_ITERATIONS} iterations"
    )
