import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, spark_partition_id

from casetally.operators.rows import (
    add_global_row_number,
    add_row_number_per_key,
    replicate_rows,
)
from casetally.session import get_parallelism
from tests.support.frames import settings, collect_tuples


@pytest.fixture
def rows(spark):
    """Yield a small DataFrame with one hot key, disabling AQE coalescing to keep multiple partitions."""
    rng = random.Random(3)
    groups = rng.choices(["hot", "a", "b", None], weights=[7, 1, 1, 1], k=3000)
    ranks = [rng.choice([None, *range(40)]) for _ in groups]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.createDataFrame(
            pa.table({"id": range(3000), "group": groups, "rank": ranks})
        )


def test_global_row_number_matches_unpartitioned_window(rows):
    order_by = [asc_nulls_last("rank"), desc("id")]
    expected_df = rows.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by))
    )
    assert collect_tuples(
        add_global_row_number(rows, order_by, "place")
    ) == collect_tuples(expected_df)


def test_row_number_per_key_matches_partitioned_window(rows):
    order_by = [asc_nulls_last("rank"), "id"]
    row_number_col = F.row_number().over(Window.partitionBy("group").orderBy(*order_by))
    numbered_df = add_row_number_per_key(rows, ["group"], order_by, "place")
    assert collect_tuples(numbered_df) == collect_tuples(
        rows.withColumn("place", row_number_col)
    )
    assert (
        numbered_df.filter("group = 'hot'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_identical_rows_get_consecutive_numbers(rows):
    numbered_rows = collect_tuples(
        add_row_number_per_key(rows.select("group"), ["group"], [], "place")
    )
    for group, size in Counter(group for group, _ in numbered_rows).items():
        assert [
            row_number for key, row_number in numbered_rows if key == group
        ] == list(range(1, size + 1))


def test_large_replication_counts_are_split_across_partitions(spark):
    counts = {1: 1, 2: 9, 3: 10, 4: 11, 5: 995}
    counts_df = spark.createDataFrame(
        pa.table({"id": list(counts), "times": list(counts.values())})
    )
    replicated_df = replicate_rows(counts_df, col("times"), "copy", chunk=10)
    expected = [(key, i + 1) for key, count in counts.items() for i in range(count)]
    assert collect_tuples(replicated_df, "id", "copy") == expected
    key_partitions = collect_tuples(replicated_df.select("id", spark_partition_id()))
    assert len(
        {partition_id for key, partition_id in key_partitions if key == 5}
    ) == get_parallelism(spark)
    assert len({partition_id for key, partition_id in key_partitions if key == 4}) == 1
