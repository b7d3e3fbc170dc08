from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from casetally.llm import queries
from casetally.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from casetally.llm.prefix_filters import Block, PrefixFilters, shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_near_duplicate,
    random_words,
    reference_components,
    words_of,
)

# Tiny limits force sketch collisions, oversized candidate groups and many blocks per host.
SMALL_LIMITS = {
    "sketch_bits": 10,
    "crowd": 3,
    "block_documents": 5,
    "block_shingles": 500,
}


def shingles(text, width):
    words = words_of((text or "").encode().lower().decode())
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, threshold):
    return {
        (left, right): len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in combinations(sorted(sets), 2)
        if not sets[left].isdisjoint(sets[right])
        and len(sets[left] & sets[right])
        >= Fraction(str(threshold)) * len(sets[left] | sets[right])
    }


def expected_clusters(rows, width, threshold):
    sets = {
        doc_id: shingles(text, width) for doc_id, text in rows if doc_id is not None
    }
    clusters = reference_components(sets, brute_force_similar_pairs(sets, threshold))
    return sorted((doc_id, len(sets[doc_id]), clusters[doc_id]) for doc_id in sets)


@pytest.fixture(scope="module")
def corpus():
    texts = [
        make_near_duplicate(random_words(1, 120), seed % 7, seed) for seed in range(60)
    ]
    texts += [random_words(2, 200)[start : start + 80] for start in range(0, 120, 3)]
    texts += [
        random_words(3, 40) + random_words(seed, seed % 12) for seed in range(100, 130)
    ]
    texts += [random_words(seed, 3 + seed % 9, vocabulary=2) for seed in range(40)]
    texts += [
        random_words(4, 30_000),
        make_near_duplicate(random_words(4, 30_000), 200, 1),
        *[random_words(5, 20)] * 30,
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rows = [((index * 7919) % 1000 - 500, text) for index, text in enumerate(texts)]
    return [*rows, *rows[:5], (None, texts[0]), (2**62, texts[1].upper())]


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityConfig(5, 0.8, **SMALL_LIMITS),
        SimilarityConfig(3, 0.9, block_documents=8),
    ],
    ids=str,
)
def test_clusters_match_brute_force(spark, corpus, rule):
    actual = similarity_classes(make_documents(spark, corpus), rule).collect()
    assert sorted(actual) == expected_clusters(corpus, rule.width, rule.threshold)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, corpus):
    pairs_df, membership_df = find_similar_pairs(
        make_documents(spark, corpus), SimilarityConfig(2, 0.75, **SMALL_LIMITS)
    )
    sets = {doc_id: shingles(text, 2) for doc_id, text in corpus if doc_id is not None}
    canonical_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(sets.items(), reverse=True)
    }
    assert dict(membership_df.collect()) == {
        doc_id: canonical_ids[shingle_set] for doc_id, shingle_set in sets.items()
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()}, 0.75
    )
    assert 0.75 in expected.values()
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_additional_orderings_prune_candidates_without_false_negatives(spark):
    texts = [" ".join(random_words(seed, 30, vocabulary=100)) for seed in range(100)]
    texts += [f"{text} more" for text in texts[:20]]
    sets = list(shingle_sets(pa.array(texts), 1))
    candidates = []
    sketch = spark.sparkContext.broadcast(np.zeros(16, np.int32))
    for num_orderings in (1, 2, 3):
        candidate_mask = Block(
            sets, PrefixFilters(1, Fraction(4, 5), num_orderings, sketch, 0)
        ).candidates()
        candidates.append(set(map(tuple, np.argwhere(candidate_mask).tolist())))
    similar_pairs = brute_force_similar_pairs(
        {doc_id: shingles(text, 1) for doc_id, text in enumerate(texts)}, 0.8
    )
    assert len(similar_pairs) == 20
    assert candidates[0] > candidates[1] > candidates[2] >= similar_pairs.keys()


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    words = random_words(1, 100)
    text = " ".join(words)
    near_duplicate = " ".join([*words, "more"])
    rows = [
        (3, near_duplicate),
        (2, text),
        (2, text),
        (None, text),
        (5, None),
        (6, ""),
        (7, "a"),
        (7, "b"),
    ]
    docs_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        2,
        5,
        6,
        7,
        None,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert (
        similarity_classes(
            make_documents(spark, []), SimilarityConfig(**SMALL_LIMITS)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select(
        "doc_id", "text"
    )
    actual_df = queries.jaccard_classes(spark, f"{data_dir}/sf0.001")
    assert sorted(actual_df.collect()) == expected_clusters(docs_df.collect(), 3, 0.9)
