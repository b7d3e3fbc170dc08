"""Approximate k-NN graph construction by NN-descent, which searches neighbours of neighbours.

Each pass joins the graph with its reverse, groups every node's neighbours, and compares them
pairwise in a local join (Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction
for generic similarity measures", 2011). Similarity is the inner product.

Nodes are hash-partitioned into shards, and edges stay within a shard. That bounds the group size in
each pass, regardless of a node's in-degree, and lets one task traverse a shard's entire graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from casetally.llm.frames import (
    Columns,
    with_arrow_columns,
    to_list_array,
    map_group_batches,
    columns_to_numpy,
)
from casetally.llm.vectors import l2_normalize, deduplicate_vectors, to_matrix
from casetally.sources.scratch import materialize, stored_step

_RANDOM_STARTS = 2
_PROPOSALS_PER_LOCAL_JOIN = 4
_NEIGHBOURS_SCHEMA = "node long, neighbours array<long>, scores array<double>"


@dataclass(frozen=True)
class GraphIndex:
    """``graph`` has ``(shard, node, vector, links)``, and ``members`` has ``(id, node)``."""

    graph: DataFrame
    members: DataFrame
    shards: int
    dimensions: int


def build_index(
    rows: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    degree: int = 16,
    shard_size: int = 16_384,
    max_passes: int = 4,
    min_change: float = 0.05,
) -> GraphIndex:
    """Index all valid vectors, linking each node to its ``degree`` nearest and reverse neighbours.

    Iteration stops once a pass replaces at most a ``min_change`` fraction of the edges. Each pass
    is materialized, so losing an executor recomputes at most part of one pass. The graph does not
    depend on the partitioning.

    Rows with a null id, and vectors that are null, zero or have null or non-finite components, are
    skipped. Ids are deduplicated. Identical vectors share a node, and shorter ones are zero-padded.
    Empty input gives an empty index, and other columns are ignored.
    """
    deduped = deduplicate_vectors(rows, vec_id, vector)
    shards = max(1, ceil(deduped.count / shard_size))
    dimensions = deduped.dimensions
    nodes = deduped.nodes.withColumn("shard", pmod(F.hash("node"), lit(shards)))

    def encode_vectors(values: pa.ListArray) -> Columns:
        matrix = to_matrix(values, dimensions)
        normalized = l2_normalize(matrix)
        return list(map(bytes, normalized.astype(np.float16))), (
            matrix * normalized
        ).sum(axis=1)

    points = with_arrow_columns(
        nodes, ["vector"], encode_vectors, "direction binary, norm double"
    )
    points = materialize(points.select("shard", "node", "direction", "norm"), "points")
    graph = _random_graph(
        points, degree, max(1, deduped.count // (shards * 8 * degree))
    )
    for _ in range(max_passes):
        graph = _descend(graph, points, degree)
        if (
            graph.agg(F.sum("changed")).first()[0] or 0
        ) <= min_change * degree * deduped.count:
            break
    links = array_union(
        _coalesce_empty_array("neighbours"), _coalesce_empty_array("admirers")
    )
    adjacency = nodes.join(graph, "node", "left").join(
        _get_reverse_neighbours(graph, 2 * degree), "node", "left"
    )
    adjacency = adjacency.select("shard", "node", "vector", links.alias("links"))
    return GraphIndex(
        materialize(adjacency, "graph"), deduped.members, shards, dimensions
    )


@stored_step
def _random_graph(points: DataFrame, degree: int, groups_per_shard: int) -> DataFrame:
    """Initialize each node's neighbours from the nearest members of random groups in its shard."""
    group_ids = (
        xxhash64(
            "shard", lit(seed), pmod(xxhash64("node", lit(seed)), groups_per_shard)
        )
        for seed in range(_RANDOM_STARTS)
    )
    members = points.withColumns({"to_beat": lit(-np.inf), "is_neighbour": lit(False)})
    members = members.withColumn("meeting", explode(array(*group_ids)))
    proposals = _propose_neighbours(members, seats=16 * degree, proposals=degree)
    return _select_top_neighbours(proposals.withColumn("is_new", lit(True)), degree)


@stored_step
def _descend(graph: DataFrame, points: DataFrame, degree: int) -> DataFrame:
    """Run one pass: a local join over each node, its neighbours and some reverse neighbours."""
    reverse_neighbours = _coalesce_empty_array("admirers")
    group_ids = array_union(array_append(reverse_neighbours, col("node")), "neighbours")
    members = (
        graph.join(points, "node")
        .join(_get_reverse_neighbours(graph), "node", "left")
        .withColumn("meeting", explode(group_ids))
        .select(
            "meeting",
            "node",
            "direction",
            "norm",
            coalesce(get("scores", degree - 1), lit(-np.inf)).alias("to_beat"),
            array_contains(reverse_neighbours, col("meeting")).alias("is_neighbour"),
        )
    )
    proposals = _propose_neighbours(
        members, seats=2 * degree + 1, proposals=_PROPOSALS_PER_LOCAL_JOIN
    )
    existing = graph.drop("changed").withColumn("is_new", lit(False))
    return _select_top_neighbours(
        existing.unionByName(proposals.withColumn("is_new", lit(True))), degree
    )


def _get_reverse_neighbours(graph: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each node's reverse neighbours, optionally only the ``limit`` that rank it highest."""
    edges = graph.selectExpr(
        "node AS admirer", "posexplode(neighbours) AS (place, node)"
    )
    reverse_neighbours = collect_list("admirer")
    if limit:
        sorted_by_rank = sort_array(collect_list(struct("place", "admirer")))
        reverse_neighbours = F.slice(sorted_by_rank["admirer"], 1, limit)
    return edges.groupBy("node").agg(reverse_neighbours.alias("admirers"))


def _propose_neighbours(members: DataFrame, seats: int, proposals: int) -> DataFrame:
    """For each node in a group, propose the nearest members that outscore its worst neighbour.

    Groups are keyed by the ``meeting`` column and capped at ``seats`` members.
    """

    def run_local_join(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        column_names = "meeting", "node", "norm", "to_beat", "is_neighbour"
        group_ids, nodes, norms, worst_scores, is_neighbour = columns_to_numpy(
            batch, *column_names
        )
        packed = b"".join(batch["direction"].to_numpy(zero_copy_only=False))
        unit_vectors = (
            np.frombuffer(packed, np.float16).reshape(len(nodes), -1).astype(np.float64)
        )
        priority_order = np.lexsort(
            (nodes ^ group_ids, ~is_neighbour, nodes != group_ids, group_ids)
        )
        positions = bounds[:-1, None] + np.arange(min(seats, np.diff(bounds).max()))
        is_valid = positions < bounds[1:, None]
        member_idx = priority_order[np.where(is_valid, positions, 0)]

        scores = (
            unit_vectors[member_idx]
            @ unit_vectors[member_idx].transpose(0, 2, 1)
            * norms[member_idx][:, None, :]
        )
        is_pair = (
            is_valid[:, :, None]
            & is_valid[:, None, :]
            & ~np.eye(member_idx.shape[1], dtype=bool)
        )
        scores[~(is_pair & (scores > worst_scores[member_idx][:, :, None]))] = -np.inf
        cutoff = np.sort(scores, axis=2)[
            :, :, -min(proposals, member_idx.shape[1]), None
        ]
        is_selected = (scores >= cutoff) & (scores > -np.inf)
        group_idx, _, neighbour_idx = np.nonzero(is_selected)
        counts = is_selected.sum(axis=2)
        lengths = counts[counts > 0]
        neighbours = to_list_array(nodes[member_idx[group_idx, neighbour_idx]], lengths)
        yield nodes[member_idx[counts > 0]], neighbours, to_list_array(
            scores[is_selected], lengths
        )

    return map_group_batches(members, ["meeting"], run_local_join, _NEIGHBOURS_SCHEMA)


def _select_top_neighbours(proposals: DataFrame, degree: int) -> DataFrame:
    """Keep each node's top ``degree`` distinct neighbours, ordered by descending score.

    ``changed`` counts the new neighbours. Half-precision products sum exactly in doubles, so a pair
    has the same score in every group and its duplicates sort next to each other.
    """

    def merge_proposals(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        lengths = batch["neighbours"].value_lengths().to_numpy()
        nodes, is_new = (
            np.repeat(values, lengths)
            for values in columns_to_numpy(batch, "node", "is_new")
        )
        neighbours, scores = (
            batch[name].flatten().to_numpy() for name in ("neighbours", "scores")
        )
        order = np.lexsort((is_new, neighbours, -scores, nodes))
        is_distinct = (np.diff(nodes[order]) != 0) | (np.diff(neighbours[order]) != 0)
        order = order[np.concatenate([[True], is_distinct])]
        order = order[
            np.arange(len(order)) - np.searchsorted(nodes[order], nodes[order]) < degree
        ]
        node_ids, starts, counts = np.unique(
            nodes[order], return_index=True, return_counts=True
        )
        n_changed = np.add.reduceat(is_new[order], starts, dtype=np.int64)
        yield node_ids, to_list_array(neighbours[order], counts), to_list_array(
            scores[order], counts
        ), n_changed

    return map_group_batches(
        proposals, ["node"], merge_proposals, f"{_NEIGHBOURS_SCHEMA}, changed long"
    )


def _coalesce_empty_array(name: str) -> Column:
    return coalesce(name, array().cast("array<long>"))
