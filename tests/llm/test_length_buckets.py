from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from casetally.llm import queries
from casetally.llm.length_buckets import optimal_boundaries, pack, split_into_sequences
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_words, words_of


def padded_size(histogram, boundaries):
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


def assert_valid_batches(rows, num_buckets, token_budget):
    histogram = Counter(max(row.n_tokens or 0, 1) for row in rows)
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert sum(row.padded_length for row in rows) == padded_size(histogram, boundaries)
    assert all(
        (row.n_tokens or 0) <= row.padded_length == boundaries[row.bucket]
        for row in rows
    )
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) * length <= token_budget
        assert (
            len(slots) == token_budget // length
            or (batch_id + 1, length) not in batches
        )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, num_buckets):
    *shorter, longest = sorted(histogram)
    candidates = (
        subset + (longest,)
        for size in range(num_buckets)
        for subset in combinations(shorter, size)
    )
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, candidate) for candidate in candidates
    )


def test_batching_preserves_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" " + "\n".join(random_words(0, size)) for size in (999, 1000, 1001, 50_000)),
    ]
    docs_df = make_documents(spark, enumerate(texts)).withColumnRenamed(
        "node", "bucket"
    )
    rows = pack(
        split_into_sequences(docs_df, 1000), buckets=3, token_budget=4500
    ).collect()
    assert_valid_batches(rows, 3, 4500)
    assert all(
        row.n_tokens == len(words_of(row.text)) and row.place == "place" for row in rows
    )
    for doc_id, text in enumerate(texts):
        chunks = sorted(
            (row.piece, row.text or "") for row in rows if row.doc_id == doc_id
        )
        assert chunks and "".join(chunk for _, chunk in chunks) == (text or "")


def test_null_and_duplicate_rows_get_distinct_slots(spark):
    lengths = [(None, None, None), (1, 0, -3), *[(2, 0, 5)] * 40]
    sequences_df = spark.createDataFrame(
        lengths, "doc_id long, piece int, n_tokens long"
    )
    rows = pack(sequences_df, token_budget=16).collect()
    assert len(rows) == 42
    assert_valid_batches(rows, 16, 16)
    assert pack(sequences_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="40 sequences exceed"):
        pack(sequences_df, token_budget=4)


def test_query_batches_all_tokens(spark, sample_tables):
    rows = queries.length_bucket_batches(spark, sample_tables).collect()
    assert_valid_batches(rows, 16, 65_536)
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet").collect()
    assert sum(row.n_tokens for row in rows) == sum(
        len(words_of(doc.text)) for doc in docs
    )
