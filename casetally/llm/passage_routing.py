"""Find candidate duplicate passages and give those that may match the same routing key.

A window's *anchor* is its minimizer: the minimum hash of its shorter word n-grams. Identical
windows have the same anchor, as do most adjacent windows. A window whose anchor occurs in no other
document cannot be a duplicate. The remaining windows are extracted as passages and tagged with
their anchor's routing key, ``host``, so every duplicate has the same host as its first occurrence.
"""

from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    lit,
    md5,
    struct,
    when,
)

from casetally.llm.frames import Columns, to_list_array, map_arrow_chunks
from casetally.llm.words import sliding_reduce, window_hashes, word_hashes
from casetally.operators.joins import null_safe_join
from casetally.operators.rows import union_by_name
from casetally.sources.scratch import materialize, stored_step

# Split hosts and passages at multiples of this many words, regardless of document length.
_SECTION_SIZE = 2048
_POSITION_COLUMNS = ["doc", "variant", "start"]
_POSITION_SCHEMA = "doc long, variant int, start int"


class _Route(NamedTuple):
    """A window range ``[begin, end)`` with its routing key and reference/probe flags."""

    begin: int
    end: int
    host: int | None
    is_reference: bool
    is_probe: bool


def route_passages(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return candidate passages as ``(doc, variant, start, text, host, is_reference, is_probe)``.

    ``variant`` is a hash that distinguishes texts with the same id, and ``start`` is a word offset.
    A reference may contain a window's first occurrence, and a probe may contain a later one.

    The number of references per host is bounded: when more than ``crowd`` passages share an
    anchor, exact duplicates are routed separately, and the deduplicated passages are rerouted by
    full-window hash, with one reference per window.
    """
    texts = texts.withColumn("start", lit(0))
    passages = _cut(
        texts, _shared_windows(texts, window, (window + 1) // 2, crowd), window
    )
    skewed = passages.filter("host IS NULL").select(
        *_POSITION_COLUMNS, "text", md5("text").alias("digest")
    )
    doc_bounds = skewed.groupBy("digest").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")
    )
    skewed = materialize(null_safe_join(skewed, doc_bounds, ["digest"]), "crowded")
    duplicates = skewed.filter("first < last").selectExpr(
        *_POSITION_COLUMNS,
        "text",
        "hash(digest) host",
        "doc = first is_reference",
        "doc > first is_probe",
    )
    distinct = skewed.filter("doc = first").select(*_POSITION_COLUMNS, "text")
    rerouted = _cut(distinct, _shared_windows(distinct, window, window, None), window)
    return union_by_name(passages.filter("host IS NOT NULL"), duplicates, rerouted)


@stored_step
def _shared_windows(
    texts: DataFrame, window: int, run: int, crowd: int | None
) -> DataFrame:
    """Return each text's window ranges whose ``run``-word anchor occurs in another document."""
    anchors = materialize(_extract_anchors(texts, window, run), "anchors")
    anchors = anchors.select(
        *_POSITION_COLUMNS, inline(arrays_zip("anchor", "begin", "end"))
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min("doc").alias("first"),
        F.max("doc").alias("last"),
        F.count("*").alias("holders"),
        F.min(F.hash("doc", expr(f"(start + begin) DIV {_SECTION_SIZE}"))).alias(
            "host"
        ),
    )
    if crowd is not None:
        anchor_stats = anchor_stats.withColumn(
            "host", when(col("holders") <= crowd, col("host"))
        )
    is_reference = expr("doc = first" if crowd is None else "doc < last").alias(
        "is_reference"
    )
    route = struct(
        "begin", "end", "host", is_reference, expr("doc > first").alias("is_probe")
    )
    routed = null_safe_join(
        anchors,
        anchor_stats.filter("first < last").drop("holders"),
        ["anchor"],
        "inner",
    )
    return routed.groupBy(*_POSITION_COLUMNS).agg(collect_list(route).alias("routes"))


def _extract_anchors(texts: DataFrame, window: int, run: int) -> DataFrame:
    """Return each text's anchors with their window ranges ``[begin, end)``."""

    def compute_anchors(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            hashes, offsets = word_hashes(chunk["text"])
            ngram_hashes = window_hashes(hashes, run).view(np.int64)
            min_hashes = sliding_reduce(ngram_hashes, window - run + 1, np.minimum)
            anchor_ranges = [
                _get_anchor_ranges(
                    min_hashes[start : max(start, end - window + 1)], window
                )
                for start, end in pairwise(offsets.tolist())
            ]
            sizes = [len(values) for values, _, _ in anchor_ranges]
            columns = (
                to_list_array(np.concatenate(parts), sizes)
                for parts in zip(*anchor_ranges)
            )
            yield *chunk.select(_POSITION_COLUMNS).columns, *columns

    schema = f"{_POSITION_SCHEMA}, anchor array<long>, begin array<int>, end array<int>"
    return map_arrow_chunks(texts, compute_anchors, schema)


def _get_anchor_ranges(
    min_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collapse a text's per-window anchors into ``(anchor, begin, end)`` ranges.

    An anchor that recurs within one window length extends its existing range, so a heavily
    repeated phrase produces a few rows instead of one per word.
    """
    is_boundary = np.ones(len(min_hashes) + 1, bool)
    is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[::_SECTION_SIZE] = True
    bounds = np.flatnonzero(is_boundary)
    anchor_order = np.argsort(min_hashes[bounds[:-1]], kind="stable")
    begin = bounds[anchor_order]
    end = bounds[anchor_order + 1]
    anchor = min_hashes[begin]
    section = begin // _SECTION_SIZE
    is_new_range = np.ones(len(bounds), bool)
    is_new_range[1:-1] = (anchor[1:] != anchor[:-1]) | (section[1:] != section[:-1])
    is_new_range[1:-1] |= begin[1:] >= end[:-1] + window
    return anchor[is_new_range[:-1]], begin[is_new_range[:-1]], end[is_new_range[1:]]


@stored_step
def _cut(texts: DataFrame, routes: DataFrame, window: int) -> DataFrame:
    """Extract the routed windows as passages, merging same-host ranges whose words overlap."""

    def slice_passages(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            fields = chunk["routes"].flatten().flatten()
            all_routes = map(_Route, *(field.to_pylist() for field in fields))
            route_counts = chunk["routes"].value_lengths().to_pylist()
            rows = []
            columns = chunk.select([*_POSITION_COLUMNS, "text"]).to_pydict().values()
            for doc, variant, start, text, count in zip(*columns, route_counts):
                words = text.encode().split()
                rows += [
                    (
                        doc,
                        variant,
                        start + begin,
                        b" ".join(words[begin : end + window - 1]),
                        *routing,
                    )
                    for begin, end, *routing in _merge_routes(
                        islice(all_routes, count), window
                    )
                ]
            yield list(zip(*rows))

    schema = f"{_POSITION_SCHEMA}, text string, host int, is_reference boolean, is_probe boolean"
    return map_arrow_chunks(
        texts.join(routes.hint("shuffle_hash"), _POSITION_COLUMNS),
        slice_passages,
        schema,
    )


def _merge_routes(routes: Iterator[_Route], window: int) -> Iterator[_Route]:
    open_routes: dict[tuple, _Route] = {}
    for route in sorted(routes, key=lambda route: route.begin):
        key = route.host, route.begin // _SECTION_SIZE
        if (previous := open_routes.get(key)) and route.begin < previous.end + window:
            flags = (
                route.is_reference or previous.is_reference,
                route.is_probe or previous.is_probe,
            )
            route = _Route(
                previous.begin, max(previous.end, route.end), route.host, *flags
            )
        elif previous:
            yield previous
        open_routes[key] = route
    yield from open_routes.values()
