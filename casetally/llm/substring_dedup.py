"""Exact substring deduplication across documents, using suffix automata.

The corpus is its own reference set, split into shards of bounded size. Probing a shard's automaton
with a document gives its matching statistics against all documents with a smaller id. Probing every
shard with every document would be quadratic, so :mod:`casetally.llm.passage_routing` first filters
out text that cannot be a duplicate and routes each passage to the shard it needs.

The most heavily probed automata are built once and broadcast, up to a fixed size. The rest are
built locally in the few tasks that need them, so the full set of shards is never collected.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    when,
)

from casetally.llm.columns import column, unique_column_name
from casetally.llm.frames import (
    Columns,
    with_arrow_columns,
    map_arrow_chunks,
    map_groups,
    columns_to_numpy,
)
from casetally.llm.passage_routing import route_passages
from casetally.llm.suffix_automaton import SuffixAutomaton
from casetally.llm.words import SPACE, WORD, split_words
from casetally.operators.joins import null_safe_join
from casetally.sources.scratch import materialize, stored_step

_SPAN_SCHEMA = "doc long, variant int, start long, end long"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication. Only ``min_words`` affects the result.

    A shard holds about ``shard_bytes`` of reference text, and a task probes it with about
    ``slice_bytes``. Up to ``broadcast_shards`` shards of at most ``2 * shard_bytes`` are broadcast.
    """

    min_words: int = 50
    crowd: int = 16
    shard_bytes: int = 400_000
    slice_bytes: int = 4_000_000
    broadcast_shards: int = 8

    def __post_init__(self) -> None:
        if self.min_words < 1:
            raise ValueError("A repeat has at least one word")


def remove_repeats(
    docs: DataFrame,
    rule: SubstringDedupConfig = SubstringDedupConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate spans from ``text``; add ``n_words``, ``n_removed`` and ``removed_spans``.

    A word and its trailing whitespace are removed if it is part of a sequence of ``min_words``
    words that also occurs in a document with a smaller integer id. Matching uses the original
    input, and repeats within a single document are kept. ``removed_spans`` lists the maximal
    ``(start, end)`` ranges as word offsets.

    All rows are returned. Null and empty texts are unchanged and have zero words. Rows that share
    an id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Empty input gives empty output. The new columns overwrite columns of the same name.
    """

    def deduplicate_batch(texts: pa.Array, matched_spans: pa.Array) -> Columns:
        spans = [
            _merge_spans(doc_spans or ()) for doc_spans in matched_spans.to_pylist()
        ]
        removed_counts = [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ]
        deduplicated_texts = list(map(_remove_spans, texts.to_pylist(), spans))
        return deduplicated_texts, np.diff(split_words(texts)[1]), removed_counts, spans

    doc_key = column(doc_id).cast("long")
    text_hash = F.hash(column(text))
    texts = (
        docs.select(doc_key, text_hash, column(text))
        .toDF("doc", "variant", "text")
        .dropna()
    )
    temp_cols = [
        unique_column_name(docs, prefix) for prefix in ("doc", "variant", "spans")
    ]
    # The spans table grows with the corpus, and a shuffle hash join avoids sorting the texts.
    spans = _repeated_spans(texts, rule).toDF(*temp_cols).hint("shuffle_hash")
    joined = docs.join(
        spans, (doc_key == col(temp_cols[0])) & (text_hash == col(temp_cols[1])), "left"
    )
    stats_schema = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
    return with_arrow_columns(
        joined,
        [text, temp_cols[2]],
        deduplicate_batch,
        f"`{text}` string, {stats_schema}",
    ).drop(*temp_cols)


@stored_step
def _repeated_spans(texts: DataFrame, rule: SubstringDedupConfig) -> DataFrame:
    """Return ``(doc, variant, spans)`` for texts with duplicate spans, which may overlap."""
    passages = route_passages(texts, rule.min_words, rule.crowd)
    passages = passages.withColumn("text", col("text").cast("binary"))
    reference_bytes, probe_bytes = (
        F.sum(when(col(flag_col), octet_length("text"))).alias(name)
        for flag_col, name in (("is_reference", "stored"), ("is_probe", "streamed"))
    )
    host_sizes = materialize(
        passages.groupBy("host").agg(reference_bytes, probe_bytes), "hosts"
    )
    n_shards = 1 + (host_sizes.agg(F.sum("stored")).first()[0] or 0) // rule.shard_bytes
    shard_id = pmod(F.hash("host"), lit(n_shards)).alias("shard")
    shard_sizes = (
        host_sizes.groupBy(shard_id)
        .sum("stored", "streamed")
        .toDF("shard", "stored", "streamed")
    )
    small_shards = shard_sizes.filter(col("stored") <= 2 * rule.shard_bytes)
    broadcast_ids = [
        row.shard
        for row in small_shards.orderBy(desc("streamed")).take(rule.broadcast_shards)
    ]

    passages = passages.withColumn("shard", shard_id)
    is_broadcast = col("shard").isin(broadcast_ids)
    spans = _match_with_broadcast(passages.filter(is_broadcast), rule).union(
        _match_with_local_automata(passages.filter(~is_broadcast), shard_sizes, rule)
    )
    span = array("start", "end")
    return spans.groupBy("doc", "variant").agg(collect_set(span).alias("spans"))


def _match_with_broadcast(passages: DataFrame, rule: SubstringDedupConfig) -> DataFrame:
    """Broadcast the automata of a bounded set of shards to match probes without shuffling them."""

    def build_serialized_automaton(references: pa.RecordBatch) -> Columns:
        return references["shard"][:1], [_automaton(references).dumps()]

    automata_df = map_groups(
        passages.filter("is_reference"),
        ["shard"],
        build_serialized_automaton,
        "n int, dump binary",
    )
    automata = passages.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))

    def match_probes(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        load_automaton = lru_cache(1)(
            lambda shard_id: SuffixAutomaton.loads(automata.value[shard_id])
        )
        for chunk in chunks:
            (shard_ids,) = columns_to_numpy(chunk, "shard")
            for shard_id in np.unique(shard_ids).tolist():
                yield _find_matching_spans(
                    load_automaton(shard_id),
                    chunk.filter(shard_ids == shard_id),
                    rule.min_words,
                )

    return map_arrow_chunks(
        passages.filter("is_probe").sortWithinPartitions("shard"),
        match_probes,
        _SPAN_SCHEMA,
    )


def _match_with_local_automata(
    passages: DataFrame, shard_sizes: DataFrame, rule: SubstringDedupConfig
) -> DataFrame:
    """Hash-partition each shard's probes into slices and replicate its references to each slice."""

    def build_and_match(group: pa.RecordBatch) -> Columns:
        automaton = _automaton(group.filter(group["is_reference"]))
        return _find_matching_spans(
            automaton, group.filter(group["is_probe"]), rule.min_words
        )

    slice_counts = shard_sizes.select(
        "shard", ceil(col("streamed") / rule.slice_bytes).alias("slices")
    )
    target_slices = expr("if(is_reference, sequence(0, slices - 1), array(own))")
    sliced_passages = (
        null_safe_join(passages, slice_counts.dropna(), ["shard"], "inner")
        .withColumn("own", expr("pmod(hash(doc, start), slices)"))
        .withColumn("slice", explode(target_slices))
        .withColumn("is_probe", expr("is_probe AND slice = own"))
    )
    return map_groups(
        sliced_passages, ["shard", "slice"], build_and_match, _SPAN_SCHEMA
    )


def _automaton(references: pa.RecordBatch) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        zip(references["doc"].to_pylist(), references["text"].to_pylist())
    )


def _find_matching_spans(
    automaton: SuffixAutomaton, probes: pa.RecordBatch, min_words: int
) -> Columns:
    rows = zip(*probes.select(["doc", "variant", "start", "text"]).to_pydict().values())
    matches = [
        (doc_id, text_hash, offset + start, offset + end)
        for doc_id, text_hash, offset, text in rows
        for start, end in automaton.maximal_spans(text, doc_id, min_words)
    ]
    return list(zip(*matches))


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    if not spans:
        return text
    words = re.findall(f"{WORD}{SPACE}*", text)
    for start, end in reversed(spans):
        del words[start:end]
    return re.match(f"{SPACE}*", text)[0] + "".join(words)
