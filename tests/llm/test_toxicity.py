import pytest

from casetally.llm import queries
from casetally.llm.lexicon_learning import learn_lexicon
from casetally.llm.toxicity import Lexicon, Matcher, drop_toxic, score_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_words

# The insults, their obfuscated variants and the surrounding sentences are synthetic test data.
LEXICON = Lexicon(
    {
        "idiot*": 1.0,
        "loser": 1.0,
        "trash": 0.5,
        "white trash": 2.0,
        "ass": 1.0,
        "pâle": 1.0,
    },
    exceptions=["trash can", "idiot proof"],
)


def find_lexicon_matches(text):
    return Matcher(LEXICON).assess(text)[2]


@pytest.mark.parametrize(
    "word",
    [
        "IDIOT",
        "idiots",
        "1d10t",
        "іdіоt",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "ìdíöt",
        "id\u200biot",
        "id!ot!",
    ],
)
def test_detects_obfuscated_words(word):
    assert find_lexicon_matches(f"you {word}, you") == ["idiot*"]


@pytest.mark.parametrize(
    ("text", "entries"),
    [
        ("a classic bass closer", []),
        ("room 455", []),
        ("a55 and 1o$er!", ["ass", "loser"]),
        ("the TRASH\n can is idiot-proof", []),
        ("trash can, trash", ["trash"]),
        ("white trash", ["white trash"]),
        ("pale", []),
        ("Pâle", ["pâle"]),
    ],
)
def test_matches_respect_word_boundaries_numbers_accents_and_exceptions(text, entries):
    assert find_lexicon_matches(text) == entries


def test_scores_depend_on_term_weight_and_text_length(spark):
    texts = [
        "idiot loser",
        "idiot here",
        "trash here",
        "fine " * 100_000 + "idiot",
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(
        score_toxicity(make_documents(spark, enumerate(texts)), LEXICON).collect()
    )
    scores = [row.score for row in rows]
    assert 1 >= scores[0] > scores[1] > scores[2] > 0.7 > scores[3] > 0
    assert scores[4:] == [0] * len(EDGE_CASE_TEXTS)


def test_drop_toxic_preserves_clean_rows_and_columns(spark):
    docs_df = make_documents(
        spark, [(1, "idiot"), (2, "fine"), (2, "fine"), (None, None)]
    )
    docs_df = docs_df.withColumnsRenamed({"size": "score", "node": "Matched"})
    clean_df = drop_toxic(docs_df, LEXICON)
    assert (clean_df.columns, clean_df.collect()) == (
        docs_df.columns,
        docs_df.collect()[1:],
    )
    assert drop_toxic(docs_df.limit(0), LEXICON).collect() == []


def test_learns_stems_and_exceptions(spark):
    def make_text(seed, *extra_words):
        return " ".join([*random_words(seed, 20, vocabulary=9), *extra_words])

    toxic_texts = [
        make_text(seed, f"grok{'aeiou'[seed % 5]}{'xyz'[seed % 3]}")
        for seed in range(30)
    ]
    toxic_texts += [make_text(seed, "blarg", "w1", "blarg") for seed in range(30)]
    clean_texts = [
        make_text(seed, *["blarg", "sauce"] * (seed < 4)) for seed in range(200)
    ] + EDGE_CASE_TEXTS
    label_rows = [
        *enumerate([1] * len(toxic_texts) + [0] * len(clean_texts)),
        (None, 1),
        (0, 1),
        (61, None),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    lexicon = learn_lexicon(
        make_documents(spark, enumerate(toxic_texts + clean_texts)), labels_df
    )
    matcher = Matcher(lexicon)
    held_out_texts = [
        make_text(-1, "grokking"),
        make_text(-1, "blarg blarg"),
        make_text(-1, "blarg sauce"),
        make_text(-1),
    ]
    predictions = [
        lexicon.score(*matcher.assess(text)[:2]) >= 0.7 for text in held_out_texts
    ]
    assert predictions == [True, True, False, False]


def test_lexicon_learnt_from_empty_labels_scores_zero(spark):
    docs_df = make_documents(spark, [(1, "idiot")])
    lexicon = learn_lexicon(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert score_toxicity(docs_df, lexicon).first().score == 0


def test_held_out_precision_and_recall_meet_thresholds(spark, large_tables):
    labels_df = spark.read.parquet(f"{large_tables}/labels.parquet")
    scored_df = (
        queries.toxicity_scores(spark, large_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    totals_df = scored_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, predicted_positives, actual_positives = totals_df.first()
    assert true_positives / predicted_positives >= 0.95
    assert true_positives / actual_positives >= 0.9
