import numpy as np
import pytest

from casetally.llm import queries
from casetally.llm.graph_search import exact_search, recall, search
from casetally.llm.nn_descent import build_index
from tests.llm.embeddings import INVALID_EMBEDDINGS, make_embeddings


def brute_force_neighbors(vectors, query_id, k):
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


def test_nn_descent_builds_knn_graph_with_high_recall(spark):
    vectors = np.random.default_rng(0).standard_normal((3000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = build_index(
        make_embeddings(spark, enumerate(vectors.tolist())), degree=10
    ).graph.collect()
    num_hits = sum(
        len(set(row.links[:10]) & set(brute_force_neighbors(vectors, row.node, 10)))
        for row in graph
    )
    assert num_hits / (10 * len(vectors)) > 0.95


def test_sharded_search_handles_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.2, 3, (3000, 1))
    vectors[1::3] = vectors[1]
    vectors[2::9] = vectors[2] + 0.01 * rng.standard_normal(vectors[2::9].shape)
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(df, shard_size=800, max_passes=2)
    queries_df = df.filter("vec_id % 50 = 0")
    approx_df = search(index, queries_df, 10, beam=48)
    exact_df = exact_search(index, queries_df, 10)
    expected = [
        vec_id
        for query_id in range(0, 3000, 50)
        for vec_id in brute_force_neighbors(vectors, query_id, 10)
    ]
    assert [row.vec_id for row in sorted(exact_df.collect())] == expected
    assert recall(approx_df, exact_df) >= 0.9


def test_search_skips_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    rows = [
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (1, [-1.0]),
    ]
    rows += [(9, [1.0, 0.0]), (None, [7.0, 7.0]), *enumerate(INVALID_EMBEDDINGS, 10)]
    df = make_embeddings(spark, rows)
    actual = search(
        build_index(df), df.filter("vec_id = 4 OR vec_id >= 10"), 20
    ).collect()
    assert sorted(actual) == [
        (4, 1, 2, 2.0),
        (4, 2, 3, 2.0),
        (4, 3, 9, 1.0),
        (4, 4, 1, -1.0),
    ]


def test_breaks_ties_by_smaller_id_across_duplicates_shards_and_blocks(spark):
    vectors = np.random.default_rng(2).integers(1, 4, (1200, 4)).astype(float)
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    actual = search(build_index(df, shard_size=30, max_passes=1), df, 5).collect()
    expected = [
        vec_id
        for query_id in range(len(vectors))
        for vec_id in brute_force_neighbors(vectors, query_id, 5)
    ]
    assert [row.vec_id for row in sorted(actual)] == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_empty_or_single_row_index_returns_no_results(spark, rows):
    df = make_embeddings(spark, rows)
    assert search(build_index(df), df, 5).collect() == []


def test_graph_neighbours_query_has_high_recall_and_exact_scores(spark, large_tables):
    rows = sorted(spark.read.parquet(f"{large_tables}/embeddings.parquet").collect())
    vectors = np.array([row.embedding for row in rows])
    actual = queries.graph_neighbours(spark, large_tables).collect()
    query_ids = range(0, len(rows), 20)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in brute_force_neighbors(vectors, query_id, 20)
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.95 * len(
        expected
    )
    expected_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(expected_scores, abs=1e-14)
