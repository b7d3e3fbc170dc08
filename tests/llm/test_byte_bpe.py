import os
import sys
from hashlib import sha256
from itertools import batched, product
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.llm import queries
from casetally.llm.byte_bpe import SPLIT_PATTERN, Tokenizer, read_ranks
from casetally.llm.prefix_encoder import PrefixEncoder, recover_merge_pairs
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents

TEXTS = st.text("aaeht sn'l\n\t0.=é世😀  \x1c\x85\x00\ua7ce\U00011de0", max_size=90)


def load_vocabulary(name="byte_bpe_50k"):
    return read_ranks(Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def encoders(request):
    ranks = load_vocabulary(request.param)
    return PrefixEncoder(
        ranks, recover_merge_pairs(ranks), SPLIT_PATTERN
    ), reference_encoder(ranks)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark, load_vocabulary())


@settings(deadline=None, max_examples=300)
@given(text=TEXTS | st.text("ab=", min_size=60, max_size=200))
def test_token_ids_match_tiktoken(encoders, text):
    encoder, reference_encode = encoders
    assert np.frombuffer(encoder.encode(text), np.int32).tolist() == reference_encode(
        text
    )
    assert encoder.read_table(text, encoder.table(text)) == reference_encode(text)


@settings(deadline=None, max_examples=300)
@given(head=TEXTS, old=TEXTS, new=TEXTS, tail=TEXTS)
def test_incremental_edit_matches_rebuilt_prefix_table(encoders, head, old, new, tail):
    encoder, text = encoders[0], head + old + tail
    edited_text, prefix_table, _ = encoder.edit(
        text, encoder.table(text), len(head), len(head + old), new
    )
    assert (edited_text, prefix_table) == (
        head + new + tail,
        encoder.table(head + new + tail),
    )


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = {bytes([value]): value for value in range(256)} | {b"xyz": 256}
    encoder = PrefixEncoder(ranks, recover_merge_pairs(ranks), SPLIT_PATTERN)
    for text in ("xyz,xyzx", "xyzxyz"):
        assert np.frombuffer(
            encoder.encode(text), np.int32
        ).tolist() == reference_encoder(ranks)(text)


@pytest.mark.parametrize("before", ["a", "1", "="])
def test_pretokenization_matches_tiktoken_for_all_assigned_code_points(before):
    ranks = {bytes([value]): value for value in range(256)}
    ranks |= {before.encode() + byte: 256 + value for byte, value in ranks.items()}
    encoder = PrefixEncoder(ranks, recover_merge_pairs(ranks), SPLIT_PATTERN)
    reference_encode = reference_encoder(ranks)
    all_characters = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned_characters = regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", all_characters)
    for characters in batched(assigned_characters, 500):
        text = "".join(f"{before}{character}\n" for character in characters)
        assert np.frombuffer(
            encoder.encode(text), np.int32
        ).tolist() == reference_encode(text)


def test_edge_case_texts_round_trip(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "a" * 30_000, "word " * 200_000, "one"]
    texts += map(
        "".join, product([" ", "\n", "\xa0", "\u2003", "é", "a", "'s", "世"], repeat=4)
    )
    docs = make_documents(spark, enumerate(texts)).withColumnRenamed(
        "size", "token_ids"
    )
    rows = sorted(tokenizer.decode(tokenizer.encode(docs)).collect())
    reference_encode = reference_encoder(load_vocabulary())
    assert [row.token_ids for row in rows] == [
        reference_encode(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert (
        tokenizer.decode(tokenizer.encode(docs.filter("text IS NULL"))).first().decoded
        == b""
    )
    assert tokenizer.decode(tokenizer.encode(docs.limit(0))).collect() == []


def test_unknown_ids_decode_to_null(spark, tokenizer):
    token_ids = [[64, 65], None, [64, None], [-1], [60_000], []]
    df = spark.createDataFrame(zip(token_ids), "token_ids array<int>").coalesce(1)
    assert [row.decoded for row in tokenizer.decode(df).collect()] == [
        b"ab",
        *[None] * 4,
        b"",
    ]


def test_appends_and_edits_recompute_only_nearby_positions(spark, tokenizer):
    text = "the quick brown fox " * 500 + "jump"
    edits = [(text, None, None, "ing"), (text, 4, 9, "slow"), (text, 9, 10, None)]
    edits.append((None, 5, 2, "x"))
    edits_df = spark.createDataFrame(
        edits, "text string, start int, end int, replacement string"
    )
    edited_rows = tokenizer.edit(
        tokenizer.with_prefix_tables(edits_df.coalesce(1))
    ).collect()
    expected = [text + "ing", "the slow" + text[9:], text[:9] + text[10:], "x"]
    assert [row.text for row in edited_rows] == expected
    assert [row.token_ids for row in edited_rows] == list(
        map(reference_encoder(load_vocabulary()), expected)
    )
    assert [row.recomputed for row in edited_rows] == [3, 4, 5, 1]


def test_bpe_round_trip_query_matches_tiktoken(spark, sample_tables):
    reference_encode = reference_encoder(load_vocabulary())
    expected = []
    for row in spark.read.parquet(f"{sample_tables}/documents.parquet").collect():
        token_ids = reference_encode(row.text)
        joined_ids = " ".join(map(str, token_ids))
        digests = (sha256(text.encode()).hexdigest() for text in (joined_ids, row.text))
        expected.append((row.doc_id, len(token_ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, sample_tables).collect()) == sorted(
        expected
    )
