from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from casetally.llm import queries
from casetally.llm.substring_dedup import SubstringDedupConfig, remove_repeats
from casetally.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_near_duplicate,
    random_words,
    words_of,
)


def reference_dedup_words(rows, width):
    """Yield each row's ID, its words, and those left after removing n-grams seen at a lower ID."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = words_of(text)
        for start in range(len(words) - width + 1):
            first_doc_ids.setdefault(" ".join(words[start : start + width]), doc_id)
    for doc_id, text in rows:
        words, removed_indices = words_of(text), set()
        for start in range(len(words) - width + 1 if doc_id is not None else 0):
            if first_doc_ids[" ".join(words[start : start + width])] < doc_id:
                removed_indices.update(range(start, start + width))
        yield doc_id, words, [
            word for index, word in enumerate(words) if index not in removed_indices
        ]


@pytest.fixture(scope="module")
def corpus():
    texts = [
        make_near_duplicate(random_words(1, 300), seed % 4, seed) for seed in range(30)
    ]
    texts += [
        random_words(n, 20) + random_words(2, 70)[n % 9 :] + random_words(n + 50, 9)
        for n in range(10, 50)
    ]
    texts += [
        [f"before{size}", *random_words(3, size), f"after{size}"]
        for size in (60, 49, 50, 51)
    ]
    texts += [random_words(seed, 150, vocabulary=2) for seed in range(8)]
    texts += [
        ["same"] * 5_000,
        ["same"] * 60,
        random_words(4, 80) * 2,
        *[random_words(5, 55)] * 25,
    ]
    texts += [
        random_words(n, n % 4) + random_words(7, 2 + n % 2 * 5) * (8 + n)
        for n in range(40)
    ]
    texts += [
        random_words(6, 20_000),
        make_near_duplicate(random_words(6, 20_000), 100, 1),
    ]
    texts = [
        " \n"[index % 2].join(words) for index, words in enumerate(texts)
    ] + EDGE_CASE_TEXTS * 2
    rows = [((index * 7919) % 1000 - 500, text) for index, text in enumerate(texts)]
    return [*rows, *rows[:5], (None, texts[0]), (rows[3][0], texts[40])]


@pytest.mark.parametrize(
    "rule",
    [
        SubstringDedupConfig(50, shard_bytes=20_000, broadcast_shards=0),
        SubstringDedupConfig(
            9, crowd=3, shard_bytes=20_000, slice_bytes=8_000, broadcast_shards=3
        ),
    ],
    ids=str,
)
def test_dedup_matches_brute_force(spark, corpus, rule):
    rows = remove_repeats(make_documents(spark, corpus), rule).collect()
    expected = [
        (doc_id, len(words), len(words) - len(retained_words), retained_words)
        for doc_id, words, retained_words in reference_dedup_words(
            corpus, rule.min_words
        )
    ]
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text)) for row in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_preserves_whitespace_and_other_columns(spark):
    docs_df = make_documents(
        spark, [(1, "a b c d"), (2, " x\n\na b c y\tb  c d"), (3, None), (4, "")]
    )
    deduplicated_df = remove_repeats(
        docs_df.withColumnRenamed("size", "n_words"), SubstringDedupConfig(3)
    )
    rows = {row.doc_id: row for row in deduplicated_df.collect()}
    assert [rows[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        "a b c d",
        " x\n\ny\t",
        None,
        "",
    ]
    assert (rows[2].n_words, rows[2].removed_spans) == (8, [(1, 4), (5, 8)])
    assert (rows[2]["a.b"], rows[2].spans_0) == ("a.b", "spans_0")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_tables):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet").select(
        "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, words, retained_words in reference_dedup_words(
            docs_df.collect(), 50
        )
    ]
    actual_df = queries.repeated_passage_removal(spark, sample_tables)
    assert sorted(actual_df.collect()) == sorted(expected)


@given(
    st.lists(st.tuples(st.integers(0, 3), st.text("ab", max_size=12))), st.text("abc")
)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    passages, probe
):
    automaton = SuffixAutomaton.of(
        (doc_id, " ".join(text).encode()) for doc_id, text in passages
    )
    earlier_text = "|".join(text for doc_id, text in passages if doc_id < 2)
    expected = [
        max(
            length
            for length in range(end + 1)
            if probe[end - length : end] in earlier_text
        )
        for end in range(1, len(probe) + 1)
    ]
    automaton = SuffixAutomaton.loads(automaton.dumps())
    assert (
        list(automaton.matching_statistics([word.encode() for word in probe], 2))
        == expected
    )
