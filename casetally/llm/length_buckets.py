"""Length-bucketed batching under a token budget, with bucket boundaries that minimise padding."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    when,
    xxhash64,
)

from casetally.functions.constants import array_literal
from casetally.llm.columns import column, unwrap_row, wrap_row
from casetally.llm.words import SPACE, WORD
from casetally.operators.rows import add_global_row_number


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` padded lengths that minimise the total padding.

    ``histogram`` maps each length to its sequence count. In the dynamic programming table,
    ``cost[b, j]`` is the minimum padded size of the ``j`` shortest lengths in up to ``b`` buckets.
    Ties are broken in favour of lower boundaries.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[:, 0] = 0
    backpointers = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        split_costs = (
            cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * length
        )
        cost[1:, end], backpointers[1:, end] = split_costs.min(
            axis=1
        ), split_costs.argmin(axis=1)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers[buckets + 1 - len(boundaries), end]
    return boundaries[::-1]


def split_into_sequences(
    docs: DataFrame, max_length: int = 4096, *, text: str = "text"
) -> DataFrame:
    """Split texts into sequences of up to ``max_length`` words; add ``piece`` and ``n_tokens``.

    A document's pieces, numbered from 0, concatenate to its exact text. A text that is null or has
    no words gives one piece of 0 tokens. The new columns overwrite columns of the same name.
    """
    full_text = col("row")[text]
    remaining_words = col("words") - col("piece") * max_length
    with_counts = wrap_row(
        docs, words=coalesce(regexp_count(column(text), lit(WORD)), lit(0))
    )
    # Possessive quantifiers avoid a stack overflow when matching a long piece.
    piece_pattern = lit(f"{SPACE}*+(?:{WORD}+{SPACE}*+){{1,{max_length}}}+")
    pieces = when(
        col("words") > max_length, regexp_extract_all(full_text, piece_pattern, 0)
    )
    sequences = with_counts.select(
        "*", posexplode_outer(pieces.otherwise(array(full_text))).alias("piece", "part")
    )
    sequences = sequences.withColumns(
        {
            "n_tokens": least(remaining_words, lit(max_length)).cast("long"),
            "row": col("row").withField(f"`{text}`", col("part")),
        }
    )
    return unwrap_row(sequences, "piece", "n_tokens")


def pack(
    sequences: DataFrame,
    *,
    length: str = "n_tokens",
    key: tuple[str, ...] = ("doc_id", "piece"),
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Batch sequences, adding ``padded_length`` and zero-based ``bucket``, ``batch_id``, ``slot``.

    A sequence is padded to its bucket's boundary, and a batch holds as many sequences of one
    bucket as fit ``token_budget`` when padded. Only a bucket's last batch can be partial. Within a
    bucket, sequences are ordered by a hash of ``key`` and ``seed``. Only the histogram is
    collected, which has at most ``token_budget`` rows.

    A length that is null or below 1 counts as 1, so every row is batched, including duplicates.
    A length over the budget raises ``ValueError``; use :func:`split_into_sequences` on long texts
    first. Empty input gives empty output. The new columns overwrite columns of the same name.
    """
    if buckets < 1 or token_budget < 1:
        raise ValueError("Need at least one bucket and a budget of at least one token")
    size = greatest(column(length).cast("long"), lit(1))
    sort_hash = xxhash64(lit(seed), *map(column, key))
    bucketed = _assign_bucket_positions(
        wrap_row(sequences, size=size, shuffled=sort_hash), buckets, token_budget
    )

    bucket_counts = sorted(bucketed.groupBy("padded_length").count().collect())
    batch_sizes = [token_budget // boundary for boundary, _ in bucket_counts]
    row_counts = [n_rows for _, n_rows in bucket_counts]
    batch_counts = [
        -(-n_rows // batch_size) for n_rows, batch_size in zip(row_counts, batch_sizes)
    ]
    batch_size, row_offset, batch_offset = (
        array_literal(map(int, values), "bigint")[col("bucket")]
        for values in (
            batch_sizes,
            np.cumsum([1, *row_counts]),
            np.cumsum([0, *batch_counts]),
        )
    )
    position_in_bucket = col("place") - row_offset
    batched = bucketed.withColumns(
        {
            "batch_id": batch_offset
            + call_function("div", position_in_bucket, batch_size),
            "slot": (position_in_bucket % batch_size).cast("int"),
        }
    )
    return unwrap_row(batched, "bucket", "padded_length", "batch_id", "slot")


def _assign_bucket_positions(
    sequences: DataFrame, buckets: int, token_budget: int
) -> DataFrame:
    """Add each sequence's bucket and global row number, ``place``; a bucket may span many tasks."""
    size = col("size")
    histogram = dict(
        sequences.groupBy(least(size, lit(token_budget + 1))).count().collect()
    )
    if token_budget + 1 in histogram:
        raise ValueError(
            f"{histogram[token_budget + 1]} sequences exceed the token budget"
        )
    boundaries = array_literal(optimal_boundaries(histogram, buckets), "bigint")
    bucketed = sequences.withColumn(
        "bucket", F.size(F.filter(boundaries, lambda bound: bound < size))
    )
    bucketed = bucketed.withColumn("padded_length", boundaries[col("bucket")])
    return add_global_row_number(bucketed, ["bucket", "shuffled"], "place")
