"""An exact Jaccard self-join on word shingles, prefix-filtered under several global token orders.

1. A fixed-size sketch counts the shingles of all documents and defines the token orders.
2. Each distinct set is indexed by its rarest shingles. Sets sharing too few postings are pruned.
3. Sets that share a posting get a common *host* key, so near duplicates are shuffled about once.
4. Per host, in blocks of bounded size, a pair is verified only if it passes every order's filter.

No step enumerates all pairs in a group. Shingles are compared by 64-bit fingerprints.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    when,
)

from casetally.llm.blocks import explode_block_pairs
from casetally.llm.columns import column, unwrap_row, wrap_row
from casetally.llm.frames import (
    Columns,
    to_list_array,
    map_arrow_chunks,
    map_groups,
    columns_to_numpy,
)
from casetally.llm.prefix_filters import (
    Block,
    PrefixFilters,
    get_counter_indices,
    shingle_sets,
)
from casetally.operators.graphs import connected_components
from casetally.operators.joins import null_safe_join, with_match_flag
from casetally.operators.rows import keep_first_per_key
from casetally.sources.scratch import materialize, stored_step

_COUNTERS_PER_SLICE = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join. Only ``width`` and ``threshold`` affect the result.

    A text's shingle set holds its distinct n-grams of ``width`` words, with A to Z lowercased. A
    shorter text is a single shingle. One that is null or has no words has an empty set and never
    matches.

    The sketch is broadcast and takes ``4 * 2**sketch_bits`` bytes; a larger sketch improves pruning
    on a larger corpus. Shingles in more than ``crowd`` documents are salted to avoid skew.
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3
    sketch_bits: int = 22
    crowd: int = 1_000
    block_documents: int = 256
    block_shingles: int = 131_072

    def __post_init__(self) -> None:
        if self.width < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Need a width and orders of at least 1, and a threshold in (0, 1]"
            )


@stored_step
def similarity_classes(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, n_shingles, component_id)``.

    ``component_id`` is the smallest id in the document's connected component. There is one row per
    integer id, and rows with a null id are dropped. Rows with the same id count as one document; if
    their texts differ, the one with the lowest hash is used. Empty input gives empty output, and
    other columns are ignored.
    """
    texts = _prepare_texts(docs, doc_id, text)
    filters = _fit_filters(texts, rule)
    documents = _documents(texts, filters, rule)
    components = connected_components(_spanning_links(texts, documents, filters, rule))
    return null_safe_join(
        documents, components.toDF("original", "component"), ["original"]
    ).select(
        col("doc").alias("doc_id"),
        col("size").alias("n_shingles"),
        expr("if(size = 0, doc, coalesce(component, original)) AS component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    A set is identified by its smallest document id. Returns ``(left_id, right_id, jaccard)`` and
    ``(doc_id, set_id)``. Null and duplicate ids are handled as in :func:`similarity_classes`; use
    that function instead when there are too many near duplicates to enumerate their pairs.
    """
    texts = _prepare_texts(docs, doc_id, text)
    filters = _fit_filters(texts, rule)
    documents = _documents(texts, filters, rule)

    def find_matches(members: pa.RecordBatch) -> Columns:
        members = members.sort_by("doc")
        ids, block_ids = columns_to_numpy(members, "doc", "block")
        block = Block(list(shingle_sets(members["text"], rule.width)), filters)
        should_compare = (block_ids[:, None] != block_ids) | (
            members["low"][0] == members["high"][0]
        )
        matches = [
            (ids[left], ids[right], similarity)
            for left, is_candidate in enumerate(block.candidates() & should_compare)
            if is_candidate.any()
            for right, similarity in zip(
                *block.verified(left, np.flatnonzero(is_candidate))
            )
        ]
        return list(zip(*matches))

    members = _explode_host_members(documents).withColumn("settled", lit(False))
    block_pairs = _pair_blocks(members, rule).join(
        _member_texts(texts, documents), "doc"
    )
    schema = "left_id long, right_id long, jaccard double"
    pairs = map_groups(
        block_pairs, ["host", "low", "high"], find_matches, schema
    ).distinct()
    return pairs, documents.select("doc", "original").toDF("doc_id", "set_id")


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id from each :func:`similarity_classes` cluster, unchanged.

    Texts without words form singleton clusters, and all rows with a null id are kept.
    """
    clusters = similarity_classes(docs, rule, doc_id=doc_id, text=text)
    canonical_ids = clusters.filter("doc_id = component_id").select(
        col("doc_id").alias("doc")
    )
    rows = wrap_row(docs, doc=column(doc_id).cast("long"), variant=F.hash(column(text)))
    deduped = keep_first_per_key(
        rows.join(canonical_ids, "doc", "left_semi"), ["doc"], ["variant"]
    )
    return unwrap_row(deduped.unionByName(rows.filter("doc IS NULL")))


def _prepare_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    projected = docs.select(
        column(doc_id).cast("long").alias("doc"), column(text).alias("text")
    )
    return projected.filter("doc IS NOT NULL").withColumn("variant", F.hash("text"))


def _fit_filters(texts: DataFrame, rule: SimilarityConfig) -> PrefixFilters:
    """Build prefix filters from shingle counts, summing per-task sketches slice by slice."""
    n_counters = 1 << rule.sketch_bits
    n_slices = max(1, n_counters // _COUNTERS_PER_SLICE)

    def count_shingles(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_counters, np.int32)
        for chunk in chunks:
            tokens = np.concatenate(list(shingle_sets(chunk["text"], rule.width)))
            np.add.at(counts, get_counter_indices(tokens, n_counters), np.int32(1))
        for slice_id, part in enumerate(np.split(counts, n_slices)):
            if part.any():
                yield [slice_id], [part.tobytes()]

    def merge_slices(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = {}
        for chunk in chunks:
            for slice_id, part in zip(*chunk.to_pydict().values()):
                sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(
                    part, np.int32
                ).astype(np.int64)
        for slice_id, part in sums.items():
            yield [slice_id], [
                part.clip(max=np.iinfo(np.int32).max).astype(np.int32).tobytes()
            ]

    schema = "slice int, counts binary"
    sketch = np.zeros(n_counters, np.int32)
    partial_counts = map_arrow_chunks(
        texts.select("text"), count_shingles, schema
    ).repartition("slice")
    for slice_id, part in map_arrow_chunks(
        partial_counts, merge_slices, schema
    ).collect():
        sketch.reshape(n_slices, -1)[slice_id] = np.frombuffer(part, np.int32)
    broadcast_sketch = texts.sparkSession.sparkContext.broadcast(sketch)
    threshold = Fraction(rule.threshold).limit_denominator(10**6)
    return PrefixFilters(
        rule.width,
        threshold,
        rule.orders,
        broadcast_sketch,
        int(np.quantile(sketch, 0.9)),
    )


@stored_step
def _documents(
    texts: DataFrame, filters: PrefixFilters, rule: SimilarityConfig
) -> DataFrame:
    """Return each document's ``size`` and ``original``, the smallest id with the same shingle set.

    Canonical documents (``doc = original``) that may have a match get ``hosts`` and ``centrality``.
    """

    def compute_signature(tokens: np.ndarray) -> tuple:
        size = len(tokens)
        prefix = tokens[filters.in_order(tokens, 0)[: filters.posted_length(size)]]
        n_rare = np.count_nonzero(filters.counts(prefix) <= filters.noise + rule.crowd)
        return (
            xxhash.xxh3_128_digest(tokens),
            size,
            filters.least_shared(size),
            n_rare,
            prefix,
        )

    def compute_signatures(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            *metadata, prefixes = zip(
                *map(compute_signature, shingle_sets(chunk["text"], rule.width))
            )
            tokens = to_list_array(
                np.concatenate(prefixes).view(np.int64), list(map(len, prefixes))
            )
            yield chunk["doc"], chunk["variant"], *metadata, tokens

    schema = "doc long, variant int, digest binary, size long, needed int, rare int"
    signatures = materialize(
        map_arrow_chunks(texts, compute_signatures, f"{schema}, posted array<long>"),
        "sets",
    )
    documents = keep_first_per_key(
        signatures.drop("rare", "posted"), ["doc"], ["variant", "digest"]
    )
    canonical_ids = documents.groupBy("digest").agg(F.min("doc").alias("original"))
    documents = materialize(
        null_safe_join(documents, canonical_ids, ["digest"]).drop("digest"), "documents"
    )

    canonical_docs = documents.filter("doc = original").select(
        "doc", col("variant").alias("chosen")
    )
    distinct_sets = (
        signatures.drop("digest").join(canonical_docs, "doc").filter("variant = chosen")
    )
    postings = materialize(
        _shared_postings(distinct_sets, filters.threshold), "postings"
    )
    hosts = _assign_hosts(
        postings, documents.select("doc", "size", "needed"), filters.threshold
    )
    return documents.drop("needed").join(hosts, "doc", "left")


def _shared_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep postings whose token is a hot key or is shared with a set passing the length filter."""
    num, denom = threshold.as_integer_ratio()
    postings = sets.select(
        "doc", "size", "rare", posexplode("posted").alias("place", "token")
    )
    postings = postings.withColumn("salt", expr("if(place >= rare, doc, NULL)")).drop(
        "rare"
    )
    window = Window.partitionBy("token", "salt").orderBy("size")
    size = col("size")
    passes_length_filter = (lag(size).over(window) * denom >= size * num) | (
        size * denom >= lead(size).over(window) * num
    )
    shared = postings.withColumn("fits", passes_length_filter).filter(
        "fits OR salt IS NOT NULL"
    )
    return shared.select("doc", "place", "token")


def _assign_hosts(
    postings: DataFrame, sizes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(doc, hosts, centrality)`` such that any two similar sets share a host key.

    The position of the first token two sets share bounds the other set's size by ``reach``. Any
    token-to-host mapping would be correct. Two rounds of minimum-id label propagation map nearly
    all tokens of a near-duplicate cluster to the same host.
    """
    num, denom = threshold.as_integer_ratio()
    candidates = (
        postings.join(sizes, "doc")
        .withColumn("shared", count("*").over(Window.partitionBy("doc")))
        .filter(f"shared >= needed AND (size - place) * {denom} >= size * {num}")
        .withColumn("reach", expr(f"(size - place) * {num + denom} DIV {num} - size"))
    )
    token_stats = candidates.groupBy("token").agg(
        count("*").alias("holders"),
        F.min("doc").alias("first"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    doc_labels = (
        null_safe_join(
            candidates, token_stats.filter("holders > 1"), ["token"], "inner"
        )
        .filter("reach >= smallest AND farthest >= size")
        .groupBy("doc")
        .agg(
            F.min("first").alias("home"),
            F.sum("holders").alias("centrality"),
            collect_list("token").alias("tokens"),
        )
    )
    doc_tokens = (
        materialize(doc_labels, "homes")
        .withColumn("token", explode("tokens"))
        .drop("tokens")
    )
    hosts = doc_tokens.groupBy("token").agg(
        F.min("home").alias("host"), count("*").alias("holders")
    )
    return (
        null_safe_join(doc_tokens, hosts.filter("holders > 1"), ["token"], "inner")
        .groupBy("doc", "centrality")
        .agg(collect_set("host").alias("hosts"))
    )


@stored_step
def _spanning_links(
    texts: DataFrame,
    documents: DataFrame,
    filters: PrefixFilters,
    rule: SimilarityConfig,
) -> DataFrame:
    """Return ``(node, neighbour)`` edges with the same connected components as the full join.

    The first pass joins each block of a host's members with itself and the host's most central
    member, the pivot. Members connected to the pivot are marked ``settled``, as further edges among
    them are redundant. The second pass compares only the remaining members with all blocks.
    """

    def build_spanning_forest(members: pa.RecordBatch) -> Columns:
        members = members.sort_by([("settled", "descending"), ("doc", "ascending")])
        hosts, ids, is_settled = columns_to_numpy(members, "host", "doc", "settled")
        block = Block(list(shingle_sets(members["text"], rule.width)), filters)
        roots = np.where(is_settled, 0, np.arange(len(ids)))
        for i, is_candidate in enumerate(block.candidates()):
            if len(unconnected := np.flatnonzero(is_candidate & (roots != roots[i]))):
                merged_roots = np.append(
                    roots[block.verified(i, unconnected)[0]], roots[i]
                )
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        has_new_root = (ids[roots] != ids) & ~is_settled
        return hosts[has_new_root], ids[has_new_root], ids[roots[has_new_root]]

    def find_edges(members: DataFrame) -> DataFrame:
        block_pairs = (
            _pair_blocks(members, rule).filter("low < high").join(member_texts, "doc")
        )
        schema = "host long, doc long, root long"
        return materialize(
            map_groups(
                block_pairs, ["host", "low", "high"], build_spanning_forest, schema
            ),
            "links",
        )

    member_texts, members = _member_texts(texts, documents), _explode_host_members(
        documents
    )
    pivot = max_by("doc", struct("centrality", bitwise_not("doc"))).alias("pivot")
    pivots = members.groupBy("host").agg(
        pivot, _block_count(lit(True), rule).alias("blocks")
    )
    members = materialize(null_safe_join(members, pivots, ["host"]), "members")
    edges = find_edges(members.withColumn("settled", expr("doc = pivot")))
    multi_block = members.filter("blocks > 1")
    if not multi_block.isEmpty():
        pivot_edges = edges.withColumnRenamed("root", "pivot")
        multi_block = with_match_flag(
            multi_block, pivot_edges, ["host", "doc", "pivot"], "tied"
        )
        edges = edges.union(
            find_edges(multi_block.withColumn("settled", expr("tied OR doc = pivot")))
        )
    return edges.select("doc", "root").toDF("node", "neighbour")


def _explode_host_members(documents: DataFrame) -> DataFrame:
    return documents.select(explode("hosts").alias("host"), "doc", "size", "centrality")


@stored_step
def _member_texts(texts: DataFrame, documents: DataFrame) -> DataFrame:
    members = documents.filter("hosts IS NOT NULL").select("doc", "variant")
    join_keys = ["doc", "variant"]
    return keep_first_per_key(
        texts.join(members, join_keys, "left_semi"), join_keys, ["text"]
    ).drop("variant")


def _pair_blocks(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Pair each block of a host's members not marked ``settled`` with all of the host's blocks."""
    is_settled, open_blocks, settled_blocks = map(col, ("settled", "open", "closed"))
    block_counts = members.groupBy("host").agg(
        _block_count(~is_settled, rule).alias("open"),
        _block_count(is_settled, rule).alias("closed"),
    )
    with_counts = null_safe_join(
        members.select("host", "doc", "settled"), block_counts, ["host"]
    )
    block_id = when(
        is_settled, open_blocks + pmod(F.hash("doc"), settled_blocks)
    ).otherwise(pmod(F.hash("doc"), open_blocks))
    n_paired_blocks = when(is_settled, open_blocks).otherwise(
        open_blocks + settled_blocks
    )
    return explode_block_pairs(with_counts, block_id, n_paired_blocks).drop(
        "open", "closed"
    )


def _block_count(condition: Column, rule: SimilarityConfig) -> Column:
    n_docs = count_if(condition)
    n_shingles = F.sum(when(condition, col("size")).otherwise(0))
    n_blocks = ceil(
        greatest(n_docs / rule.block_documents, n_shingles / rule.block_shingles)
    )
    return least(n_blocks, n_docs).cast("int")
