"""Approximate nearest-neighbour queries using greedy beam search over an NN-descent graph."""

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
)

from casetally.llm.frames import Columns, map_groups
from casetally.llm.nn_descent import GraphIndex
from casetally.llm.vectors import to_matrix, filter_valid_vectors
from casetally.operators.joins import null_safe_join, with_match_flag
from casetally.operators.rows import union_by_name
from casetally.session import get_parallelism
from casetally.sources.scratch import materialize

_SMALLEST_BLOCK, _LARGEST_BLOCK = 512, 16_384
_QUERY_BATCH_SIZE = 32
_ENTRY_POINTS = 64
_EXPANSION_BATCH_SIZE = 16

# Maps a shard's vectors, its adjacency table and query vectors to candidate row indices per query.
_SearchFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    beam: int = 384,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    Blocks of queries are replicated to every shard. Within a shard, each search keeps the ``beam``
    best visited nodes and expands the best unexpanded ones until none remain. A wider beam improves
    recall, which :func:`recall` measures.

    The score is the exact inner product, in double precision. Ties go to the smaller id, and the
    row with the query's own id is excluded. A query gets all rows if there are fewer than ``k``.
    Queries are filtered like the indexed rows, so invalid queries return no rows and duplicates
    count once.
    """
    return _find_nearest_neighbours(
        index, queries, k, vec_id, vector, partial(_beam_search, beam=max(beam, k + 1))
    )


def exact_search(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Like :func:`search`, but scores every row. Provides the ground truth for :func:`recall`."""

    def brute_force_search(
        points: np.ndarray, links: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        return np.argsort(-(targets @ points.T), axis=1, kind="stable")[
            :, : 2 * (k + 1)
        ]

    return _find_nearest_neighbours(
        index, queries, k, vec_id, vector, brute_force_search
    )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the fraction of ground-truth neighbours retrieved, or None if there are none."""
    hits = with_match_flag(ground_truth, retrieved, ["query_id", "vec_id"], "hit")
    return hits.agg(avg(col("hit").cast("int"))).first()[0]


def _find_nearest_neighbours(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    vec_id: str,
    vector: str,
    search_func: _SearchFunction,
) -> DataFrame:
    dimensions = index.dimensions

    def search_shard(group: pa.RecordBatch) -> Columns:
        node_rows = group.filter(group["links"].is_valid()).sort_by("node")
        query_rows = group.filter(group["links"].is_null())
        if not (node_rows.num_rows and query_rows.num_rows):
            return ()
        node_ids = node_rows["node"].to_numpy()
        query_ids = query_rows["id"].to_numpy()
        points, targets = (
            to_matrix(side["vector"], dimensions) for side in (node_rows, query_rows)
        )
        links = _build_adjacency_table(node_ids, node_rows["links"])
        results = []
        for start in range(0, len(targets), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            batch_candidates = search_func(points, links, targets[batch_slice])
            for query_id, target, candidates in zip(
                query_ids[batch_slice], targets[batch_slice], batch_candidates
            ):
                candidates = np.sort(candidates[candidates < len(node_ids)])
                scores = (points[candidates] * target).sum(axis=1)
                top_indices = np.argsort(-scores, kind="stable")[: k + 1]
                results.append(
                    (
                        np.full(len(top_indices), query_id),
                        node_ids[candidates[top_indices]],
                        scores[top_indices],
                    )
                )
        return [np.concatenate(parts) for parts in zip(*results)]

    valid_queries = materialize(
        filter_valid_vectors(queries, vec_id, vector), "queries"
    )
    num_blocks = _block_count(valid_queries, index.shards)
    valid_queries = valid_queries.withColumn(
        "block", pmod(F.hash("id"), lit(num_blocks))
    )
    nodes_and_queries = union_by_name(
        index.graph.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1)))),
        valid_queries.withColumn(
            "shard", explode(sequence(lit(0), lit(index.shards - 1)))
        ),
    )
    schema = "query_id long, node long, score double"
    scored_nodes = map_groups(
        nodes_and_queries, ["shard", "block"], search_shard, schema
    )

    # A node is identified by its smallest id and its duplicates tie on score, so only a query's top
    # k + 1 nodes and a node's first k + 1 ids can be in the result. The + 1 allows for a self-match.
    scored_nodes = _top_n_per_key(
        scored_nodes, "query_id", [desc("score"), "node"], k + 1
    ).drop("rank")
    members = _top_n_per_key(index.members, "node", ["id"], k + 1).drop("rank")
    neighbours = null_safe_join(scored_nodes, members, ["node"], "inner").filter(
        "id != query_id"
    )
    ranked = _top_n_per_key(neighbours, "query_id", [desc("score"), "id"], k)
    return ranked.selectExpr("query_id", "rank", "id AS vec_id", "score")


def _block_count(queries: DataFrame, num_shards: int) -> int:
    """Return the number of query blocks.

    Each block replicates the graph, so use only as many as memory and parallelism require.
    """
    num_queries = queries.count()
    parallel_blocks = min(
        ceil(get_parallelism(queries.sparkSession) / num_shards),
        num_queries // _SMALLEST_BLOCK,
    )
    return max(1, ceil(num_queries / _LARGEST_BLOCK), parallel_blocks)


def _top_n_per_key(
    df: DataFrame, key: str, order_by: list[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``. Spark also limits before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _build_adjacency_table(node_ids: np.ndarray, links: pa.ListArray) -> np.ndarray:
    """Return each row's neighbour indices, padded with the next row to keep the graph connected."""
    degrees = links.value_lengths().to_numpy()
    adjacency = np.repeat(
        np.roll(np.arange(len(node_ids)), -1)[:, None], degrees.max() + 1, axis=1
    )
    neighbour_indices = np.searchsorted(node_ids, links.flatten().to_numpy())
    adjacency[np.arange(adjacency.shape[1]) < degrees[:, None]] = neighbour_indices
    return adjacency


def _beam_search(
    points: np.ndarray, links: np.ndarray, targets: np.ndarray, beam: int
) -> np.ndarray:
    """Return each target's final beam. Unused slots hold the sentinel ``len(points)``."""
    sentinel = len(points)
    query_indices = np.arange(len(targets))[:, None]
    visited = np.zeros((len(targets), sentinel + 1), bool)
    visited[:, sentinel] = True
    beam_nodes = np.full((len(targets), 0), sentinel)
    beam_scores = np.zeros(beam_nodes.shape)
    is_open = np.zeros(beam_nodes.shape, bool)
    candidates = np.tile(
        np.linspace(0, sentinel - 1, _ENTRY_POINTS).astype(int), (len(targets), 1)
    )
    while True:
        candidates.sort(axis=1)
        is_new = ~visited[query_indices, candidates]
        is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        visited[query_indices, candidates] = True
        scores = np.full(candidates.shape, -np.inf)
        for query_scores, new_mask, nodes, target in zip(
            scores, is_new, candidates, targets
        ):
            query_scores[new_mask] = points[nodes[new_mask]] @ target

        beam_scores = np.hstack([beam_scores, scores])
        top_indices = np.argsort(-beam_scores, axis=1)[:, :beam]
        beam_scores = beam_scores[query_indices, top_indices]
        beam_nodes = np.hstack([beam_nodes, np.where(is_new, candidates, sentinel)])[
            query_indices, top_indices
        ]
        is_open = np.hstack([is_open, is_new])[query_indices, top_indices]
        if not is_open.any():
            return beam_nodes

        slots_to_expand = np.argsort(~is_open, axis=1, kind="stable")[
            :, :_EXPANSION_BATCH_SIZE
        ]
        neighbours = links.take(
            beam_nodes[query_indices, slots_to_expand], axis=0, mode="clip"
        )
        neighbours[~is_open[query_indices, slots_to_expand]] = sentinel
        candidates = neighbours.reshape(len(query_indices), -1)
        is_open[query_indices, slots_to_expand] = False
