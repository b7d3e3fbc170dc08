"""Embedding preprocessing: filter out invalid vectors and deduplicate identical ones."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from casetally.llm.columns import column
from casetally.operators.joins import null_safe_join
from casetally.operators.rows import keep_first_per_key
from casetally.sources.scratch import materialize

_VALID_VECTOR_PREDICATE = """id IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


@dataclass(frozen=True)
class DistinctVectors:
    """``nodes`` has ``(node, vector, copies)``, and ``members`` has ``(id, node)``.

    A node is a distinct vector, identified by the smallest id among its duplicates.
    """

    nodes: DataFrame
    members: DataFrame
    count: int
    dimensions: int


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``(id, vector)`` for rows with an id and a finite, non-zero vector without nulls.

    If an id has several valid vectors, the smallest in sort order is kept.
    """
    vectors = df.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    return keep_first_per_key(
        vectors.filter(_VALID_VECTOR_PREDICATE), ["id"], ["vector"]
    )


def deduplicate_vectors(df: DataFrame, id_col: str, vector_col: str) -> DistinctVectors:
    """Deduplicate the output of :func:`filter_valid_vectors` so each vector is processed once."""
    valid_vectors = materialize(filter_valid_vectors(df, id_col, vector_col), "usable")
    nodes = valid_vectors.groupBy("vector").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes, "nodes")
    members = null_safe_join(valid_vectors, nodes.filter("copies > 1"), ["vector"])
    count, dimensions = nodes.agg(F.count("*"), F.max(size("vector"))).first()
    return DistinctVectors(
        nodes,
        members.selectExpr("id", "coalesce(node, id) AS node"),
        count,
        dimensions or 1,
    )


def to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Stack vectors as rows of a float64 matrix, truncated or zero-padded to ``dimensions``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def rescale_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale rows losslessly so their squares stay in range; return them and their new norms."""
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length."""
    matrix, norms = rescale_rows(matrix)
    return matrix / norms[:, None]
