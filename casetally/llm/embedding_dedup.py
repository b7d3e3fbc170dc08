"""Near-duplicate embeddings: retrieved by learned binary codes, verified by cosine similarity.

The hash tables store only codes. Original vectors are joined in only for entries with a candidate
in their bucket. Oversized buckets are split into blocks, with one task per block pair. Each task
returns edge counts and a spanning forest rather than all matching pairs.
"""

from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, count, lit, pmod, posexplode, xxhash64

from casetally.llm.binary_codes import Codebook, fit_codebook
from casetally.llm.blocks import explode_block_pairs
from casetally.llm.columns import column
from casetally.llm.frames import (
    Columns,
    with_arrow_columns,
    to_list_array,
    map_groups,
    columns_to_numpy,
)
from casetally.llm.vectors import (
    DistinctVectors,
    deduplicate_vectors,
    to_matrix,
    rescale_rows,
)
from casetally.operators.graphs import connected_components
from casetally.operators.joins import null_safe_join
from casetally.sources.scratch import materialize, stored_step

_CELL_KEYS = ["table", "key", "low", "high"]
_ENTRY_SCHEMA = (
    "table int, key long, low int, high int, block int, node long, code binary"
)


@stored_step
def near_duplicate_classes(
    rows: DataFrame,
    threshold: float = 0.9,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.99,
    sample_size: int = 5_000,
    bucket_size: int = 128,
    block_size: int = 512,
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``(vec_id, n_links, component_id, kept)``.

    Edges connect vectors with a cosine similarity of at least ``threshold``. ``n_links`` is a
    vector's degree, ``component_id`` is the smallest id in its connected component, and ``kept``
    flags the vector with that id. There are no false-positive edges. The codes are fitted on
    ``sample_size`` distinct vectors to reach ``recall`` at the threshold, with higher recall for
    closer pairs; every vector is then indexed. Identical vectors are always connected.

    Returns one row per integer id: null ids are dropped and duplicate ids count once. Vectors that
    are null, zero or contain null or non-finite values have no edges. Shorter vectors are
    zero-padded. Empty input gives empty output, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("The threshold and the recall lie in (0, 1]")
    distinct_vectors = deduplicate_vectors(rows, vec_id, vector)
    sample = np.ones((1, distinct_vectors.dimensions))
    if distinct_vectors.count:
        sampled_nodes = (
            distinct_vectors.nodes.orderBy(xxhash64("node"))
            .limit(sample_size)
            .toArrow()
        )
        sample = to_matrix(
            sampled_nodes["vector"].combine_chunks(), distinct_vectors.dimensions
        )
    key_bits = int(log2(max(1, distinct_vectors.count / bucket_size)))
    codebook = fit_codebook(sample, threshold, recall, key_bits)

    candidates = _retrieve_candidates(
        _build_table_entries(distinct_vectors, codebook, block_size), codebook
    )
    links = _rerank(
        candidates.join(distinct_vectors.nodes, "node"), codebook, threshold
    )
    links = materialize(links, "links")
    components = connected_components(links.selectExpr("node", "root AS neighbour"))
    nodes = (
        distinct_vectors.nodes.drop("vector")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(components, "node", "left")
    )
    ids = rows.select(column(vec_id).cast("long").alias("id")).dropna().distinct()
    return ids.join(
        null_safe_join(distinct_vectors.members, nodes, ["node"]), "id", "left"
    ).selectExpr(
        "id AS vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component, node, id) AS component_id",
        "id = coalesce(component, node, id) AS kept",
    )


def _build_table_entries(
    distinct_vectors: DistinctVectors, codebook: Codebook, block_size: int
) -> DataFrame:
    """Assign each node's code to its bucket in every table, with one row per block pair it is in."""

    def encode_batch(vectors: pa.ListArray) -> Columns:
        bits = codebook.bits(to_matrix(vectors, len(codebook.centre)))
        keys = to_list_array(codebook.keys(bits).ravel(), [codebook.tables] * len(bits))
        return list(map(bytes, np.packbits(bits, axis=1))), keys

    codes = with_arrow_columns(
        distinct_vectors.nodes,
        ["vector"],
        encode_batch,
        "code binary, keys array<long>",
    )
    codes = materialize(codes.select("node", "code", "keys"), "codes")
    entries = codes.select("node", "code", posexplode("keys").alias("table", "key"))
    block_counts = entries.groupBy("table", "key").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    entries = null_safe_join(
        entries, block_counts.filter("blocks > 1"), ["table", "key"]
    )
    num_blocks = coalesce("blocks", lit(1)).cast("int")
    return explode_block_pairs(entries, pmod(F.hash("node"), num_blocks), num_blocks)


def _retrieve_candidates(entries: DataFrame, codebook: Codebook) -> DataFrame:
    """Keep the entries that have at least one candidate in the same bucket and block pair."""

    def filter_candidates(group: pa.RecordBatch) -> Columns:
        return group.take(_find_candidates(group, codebook)[0]).columns

    entries = entries.select(*_CELL_KEYS, "block", "node", "code")
    return map_groups(entries, _CELL_KEYS, filter_candidates, _ENTRY_SCHEMA)


def _rerank(entries: DataFrame, codebook: Codebook, threshold: float) -> DataFrame:
    """Verify candidates by exact cosine similarity and return ``(node, links, root)``.

    Within one task, ``links`` counts the vectors matching the node, and ``root`` is the smallest
    node in its connected component.
    """

    def verify_candidates(group: pa.RecordBatch) -> Columns:
        row_indices, is_candidate = _find_candidates(group, codebook)
        group = group.take(row_indices)
        nodes, copies = columns_to_numpy(group, "node", "copies")
        vectors, norms = rescale_rows(to_matrix(group["vector"], len(codebook.centre)))
        adjacency = np.triu(
            is_candidate & (vectors @ vectors.T / np.outer(norms, norms) >= threshold)
        )
        adjacency |= adjacency.T
        roots, prev_roots = nodes, None
        while not np.array_equal(roots, prev_roots):
            roots, prev_roots = (
                np.where(adjacency, roots, roots[:, None]).min(axis=1),
                roots,
            )
        has_edges = adjacency.any(axis=1)
        return nodes[has_edges], (adjacency @ copies)[has_edges], roots[has_edges]

    return map_groups(
        entries, _CELL_KEYS, verify_candidates, "node long, links long, root long"
    )


def _find_candidates(
    group: pa.RecordBatch, codebook: Codebook
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows that have a candidate, and the candidate pair mask for those rows.

    A pair is assigned to the first table in which it shares a key, so it is counted only once.
    """
    tables, low, high, blocks, codes = columns_to_numpy(
        group, "table", "low", "high", "block", "code"
    )
    code_length = codebook.projection.shape[1]
    packed_codes = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    bits = np.unpackbits(packed_codes, axis=1, count=code_length)
    signs = bits.astype(np.float32) * 2 - 1
    is_candidate = signs @ signs.T >= code_length - 2 * codebook.radius
    np.fill_diagonal(is_candidate, False)
    if low[0] != high[0]:
        is_candidate &= blocks[:, None] != blocks
    row_indices = np.flatnonzero(is_candidate.any(axis=1))
    is_candidate = is_candidate[np.ix_(row_indices, row_indices)]
    for earlier_keys in codebook.keys(bits[row_indices]).T[: tables[0]]:
        is_candidate &= earlier_keys[:, None] != earlier_keys
    has_candidate = is_candidate.any(axis=1)
    return (
        row_indices[has_candidate],
        is_candidate[np.ix_(has_candidate, has_candidate)],
    )
