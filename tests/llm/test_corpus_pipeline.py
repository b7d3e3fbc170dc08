import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_words, words_of


def text(*parts):
    return " ".join(word for part in parts for word in part)


def write_tables(spark, output_dir, rows, labels):
    docs = make_documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) n_chars", "'x' n_words"
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return spark.read.parquet(f"{output_dir}/documents.parquet")


@pytest.fixture
def planted():
    """Return synthetic documents: one case per stage, plus toxic and clean training examples."""
    passage = random_words(1, 60)
    cases = {
        1: text(random_words(2, 100), passage),
        2: text(random_words(2, 100), passage, ["again"]),
        3: text(random_words(3, 30), passage, random_words(4, 30)),
        4: text(passage),
        5: "and Zebulon and zeb@town.example",
        6: text(random_words(6, 9_000)),
    }
    cases |= dict(enumerate(EDGE_CASE_TEXTS[:4], 10))
    cases |= {
        doc_id: text(random_words(doc_id, 40), ["blarg"] * 2)
        for doc_id in range(100, 110)
    }
    return cases | {
        doc_id: text(random_words(doc_id, 40), ["and"]) for doc_id in range(110, 130)
    }


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, planted, output
):
    labels = [(doc_id, int(doc_id < 110)) for doc_id in range(100, 130)]
    rows = [*planted.items(), (5, planted[5]), (None, "no id")]
    docs = write_tables(spark, output, rows, labels)
    expected = {
        doc_id: value for doc_id, value in rows if doc_id not in range(100, 110)
    }
    stage_changes = [
        {},
        {2: "gone"},
        {3: text(random_words(3, 30), random_words(4, 30)), 4: "gone"},
    ]
    stage_changes.append({5: "and [REMOVED] and [EMAIL]"})
    for (name, stage), changes in zip(corpus_pipeline.STAGES, stage_changes):
        stage(spark, docs, output).write.parquet(f"{output}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{output}/{name}")
        expected = {
            doc_id: value
            for doc_id, value in (expected | changes).items()
            if value != "gone"
        }
        assert docs.dtypes == input_docs.dtypes
        assert {row.doc_id: row.text for row in docs.collect()} == expected
        assert (
            docs.filter("n_chars <=> length(text) AND n_words = 'x'").count()
            == docs.count()
        )

    batches = corpus_pipeline.pack_batches(spark, docs, output).collect()
    assert len(batches) == len(expected) + 2
    assert sum(row.n_tokens for row in batches) == sum(
        map(len, map(words_of, expected.values()))
    )


def test_empty_input_returns_no_batches(spark, output):
    write_tables(spark, output, [], [])
    assert corpus_pipeline.run(spark, output).collect() == []
