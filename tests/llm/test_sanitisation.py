import re
import time
from hashlib import sha256
from math import log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.llm import queries
from casetally.llm.identifiers import find_identifiers
from casetally.llm.sanitisation import SanitisationPolicy, compute_disclosures, sanitise
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents

# All names, addresses, numbers and diagnoses in this module are synthetic.
FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    "+",
    " ",
    "(",
    "é",
    "1",
    "25",
    "256",
    "007",
    "b.c",
    "1.2.3.4",
]
FRAGMENTS += ["4111111111111111", "4111 1111", "+1 (555) 555-0100"]
NOTES = [
    "the mayor of Oakhaven is ann@town.example",
    "write to Ann@town.example in Oakhaven, the oakhaven zeppelin office",
    "the zeppelin of ann@town.example",
    "Oakhaven is a town",
    *[f"the mayor of oakwood is in the office {number}" for number in range(60)],
]
FILLER = "and so on " * 5


def reference_matches(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        weighted = (
            digit * (1 + index % 2)
            for index, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda card: 13 <= len(extract_digits(card)) <= 19 and passes_luhn(card),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def sanitise_texts(spark, texts, *args, **kwargs):
    rows = sanitise(make_documents(spark, enumerate(texts)), *args, **kwargs).collect()
    return [row.text for row in sorted(rows)]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=6, max_size=20).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == reference_matches(text)


@pytest.mark.parametrize("unit", ["a", "1", "a@", "@a.b ", "+1 (", "1."])
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_identifiers(unit * 200_000)
    assert time.process_time() - start_time < 5


def test_disclosure_is_pmi_divided_by_self_information(spark):
    disclosures_df = compute_disclosures(
        make_documents(spark, enumerate(NOTES)), SanitisationPolicy(min_texts=2)
    )
    rows_by_term = {row.term: row for row in disclosures_df.collect()}
    assert {row.entity for row in rows_by_term.values()} == {"email:ann@town.example"}
    assert rows_by_term["zeppelin"].disclosure == pytest.approx(1)
    assert rows_by_term["oakhaven"].disclosure == pytest.approx(
        log(2 / 3 / (3 / 64)) / log(64 / 3)
    )
    assert rows_by_term["the"].disclosure < 0.01
    assert "mayor" not in rows_by_term


@pytest.mark.parametrize(
    ("min_texts", "seen_once"), [(1, "[REMOVED] [REMOVED]"), (2, "write to")]
)
def test_quasi_identifiers_are_generalised_or_redacted(spark, min_texts, seen_once):
    assert sanitise_texts(
        spark, NOTES, SanitisationPolicy(threshold=0.8, min_texts=min_texts)
    ) == [
        "the mayor of oak* is [EMAIL]",
        f"{seen_once} [EMAIL] in oak*, the oak* [REMOVED] office",
        "the [REMOVED] of [EMAIL]",
        *NOTES[3:],
    ]


def test_identifying_name_is_redacted_at_any_distance_from_its_email(spark):
    adjacent_texts = [f"Marlowe m@town.example {FILLER}{number}" for number in range(9)]
    unrelated_texts = [f"Marlowe {FILLER}x@y.example", "Marlowe", *[FILLER] * 200]
    texts = [f"Marlowe {FILLER}m@town.example", *adjacent_texts, *unrelated_texts]
    assert sanitise_texts(spark, texts) == [
        f"[REMOVED] {FILLER}[EMAIL]",
        *[f"[REMOVED] [EMAIL] {FILLER}{number}" for number in range(9)],
        f"Marlowe {FILLER}[EMAIL]",
        *unrelated_texts[1:],
    ]


@pytest.mark.parametrize("everywhere", [False, True])
def test_redacting_name_never_near_its_email_requires_two_distinct_texts(
    spark, everywhere
):
    distinct_texts = [
        f"Marlowe {rare_word} {FILLER}m@town.example"
        for rare_word in ("quince", "walrus")
    ]
    duplicate_texts = [f"Fenwick {FILLER}f@town.example"] * 2
    clean_texts = [FILLER] * 60
    assert sanitise_texts(
        spark, distinct_texts + duplicate_texts + clean_texts, everywhere=everywhere
    ) == [
        f"[REMOVED] quince {FILLER}[EMAIL]",
        f"[REMOVED] walrus {FILLER}[EMAIL]",
        *[f"Fenwick {FILLER}[EMAIL]"] * 2,
        *clean_texts,
    ]


def test_terms_are_counted_consistently_with_and_without_entity(spark):
    email = "marlowe@town.example"
    entity_texts = [f"Marlowe {email}", *[f"Marlowe {FILLER}{email}"] * 2, email]
    docs_df = make_documents(
        spark, enumerate([*entity_texts, "Marlowe", *[FILLER] * 59])
    )
    disclosures = {
        row.term: row.disclosure for row in compute_disclosures(docs_df).collect()
    }
    assert disclosures["marlowe"] == pytest.approx(log(64 / 5) / log(64 / 4))
    assert "town" not in disclosures


def test_related_terms_are_generalised_even_where_protected_topic_is_absent(spark):
    texts = [
        "Blue Pox needs zorax",
        "zorax cures blue pox",
        "takes zorax",
        *["takes aspirin"] * 40,
    ]
    taxonomy = {"zorax": "antiviral", "antiviral": "medicine", "aspirin": "medicine"}
    policy = SanitisationPolicy(
        protected=["blue pox"], threshold=0.8, min_texts=2, broader=taxonomy.get
    )
    expected = [
        "[PROTECTED] needs medicine",
        "medicine cures [PROTECTED]",
        "takes medicine",
    ]
    assert sanitise_texts(spark, texts, policy, everywhere=True) == expected + texts[3:]


def test_preserves_columns_for_edge_case_rows(spark):
    long_text = "word " * 200_000
    overlapping_text = "😀 +4222 2222 2222 2 at 10.0.0.1"
    rows = (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(1, overlapping_text)] * 2
        + [(2, long_text + "a@b.c")]
    )
    docs_df = make_documents(spark, rows).withColumnRenamed("doc", "spans")
    sanitised_df = sanitise(docs_df, SanitisationPolicy(min_texts=2))
    assert sanitised_df.columns == docs_df.columns
    spans = [("ip", 23, 31), ("card", 3, 19), ("phone", 2, 19)]
    expected = [(None, text, []) for text in EDGE_CASE_TEXTS] + [
        (1, "😀 [PHONE] at [IP]", spans)
    ] * 2
    expected.append(
        (2, long_text + "[EMAIL]", [("email", len(long_text), len(long_text) + 5)])
    )
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.spans)))
        for row in sanitised_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert sanitise(docs_df.limit(0)).collect() == []


def test_query_lists_all_identifiers(spark, sample_tables):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    texts = dict(docs_df.select("doc_id", "text").collect())
    rows = queries.personal_data_spans(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert any("term" in row.spans for row in rows)
    for row in rows:
        spans = reference_matches(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(spans)
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
