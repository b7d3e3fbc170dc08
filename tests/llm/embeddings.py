"""Small synthetic embedding tables for tests."""

from collections.abc import Iterable
from math import inf, nan

from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import with_conflicting_columns

INVALID_EMBEDDINGS = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]


def make_embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None]]
) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )
