import zlib
from collections import Counter
from datetime import date
from itertools import pairwise, product

import pytest

from casetally.llm import queries
from casetally.llm.hilbert_shards import (
    curve_index,
    assign_hilbert_shards,
    shard_ranges,
    write_shards,
)
from tests.llm.corpora import with_conflicting_columns


def assert_contiguous_hilbert_ranges(rows):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shard_sizes = Counter(row.shard for row in rows)
    assert [row.slot for row in rows] == [
        slot for size in shard_sizes.values() for slot in range(size)
    ]
    assert all(prev.curve_index <= curr.curve_index for prev, curr in pairwise(rows))
    return shard_sizes


@pytest.mark.parametrize(("axes", "bits"), [("x", 3), ("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells = list(product(range(1 << bits), repeat=len(axes)))
    grid_df = spark.createDataFrame(
        [(list(cell), *cell) for cell in cells], ["cell", *axes]
    )
    cell_by_index = dict(
        grid_df.select(
            curve_index([grid_df[axis] for axis in axes], bits), "cell"
        ).collect()
    )
    assert sorted(cell_by_index) == list(range(len(cells)))
    for index in range(1, len(cells)):
        assert (
            sum(
                abs(a - b)
                for a, b in zip(cell_by_index[index - 1], cell_by_index[index])
            )
            == 1
        )


def test_written_shards_can_be_pruned_on_each_skewed_dimension(spark, output):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id",
        "pow(2, id % 32) AS price",
        "format_string('site-%02d', id DIV 32) AS site",
    )
    write_shards(assign_hilbert_shards(grid_df, ["price", "site"], 16), output)
    ranges = shard_ranges(spark.read.parquet(output), ["price", "site"]).collect()
    assert [shard.n_rows for shard in ranges] == [64] * 16
    assert sum(shard.price.min <= 512 <= shard.price.max for shard in ranges) == 4
    assert sum(shard.site.min <= "site-20" <= shard.site.max for shard in ranges) == 4


def test_balances_shards_by_weight_with_edge_case_rows_and_hot_key(spark):
    rows = [(1, "a", 1.0, date(2024, 1, 1), 7)] * 60 + [(None,) * 5] * 3
    rows += [
        (doc_id, "é" * doc_id * 500, float("nan"), None, doc_id - 5)
        for doc_id in range(20)
    ]
    schema = "doc_id long, `la.ng` string, load double, shard date, bytes long"
    df = with_conflicting_columns(spark.createDataFrame(rows, schema))
    sharded_rows = assign_hilbert_shards(
        df, ["la.ng", "load", "shard"], 5, weight="bytes"
    ).collect()
    assert len(sharded_rows) == len(rows)
    assert sorted(assert_contiguous_hilbert_ranges(sharded_rows)) == list(range(5))
    shard_weights = [
        sum(max(row.bytes or 1, 1) for row in sharded_rows if row.shard == n)
        for n in range(5)
    ]
    assert all(abs(weight - sum(shard_weights) / 5) <= 14 for weight in shard_weights)
    assert {(row.row, row["a.b"]) for row in sharded_rows} == {("row", "a.b")}


def test_empty_input_returns_no_shards(spark):
    assert (
        assign_hilbert_shards(spark.range(0).toDF("doc_id"), ["doc_id"], 4).collect()
        == []
    )


def test_hilbert_layout_query_balances_rows_without_python_udfs(spark, sample_tables):
    layout_df = queries.hilbert_layout(spark, sample_tables)
    rows = layout_df.collect()
    assert (
        sorted(assert_contiguous_hilbert_ranges(rows).values()) == [62] * 8 + [63] * 8
    )
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet").collect()
    content_by_id = {doc.doc_id: doc.text.encode() for doc in docs}
    expected = {
        doc_id: (len(content) + 1, zlib.crc32(content))
        for doc_id, content in content_by_id.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    physical_plan = layout_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in physical_plan for keyword in ("Python", "Pandas", "Arrow")
    )
