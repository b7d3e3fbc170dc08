"""Turn raw documents into training batches in five stages, each materialised as Parquet.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the schema of ``docs``. Null and empty texts pass through every stage,
rows with a null ID are never treated as duplicates, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from casetally.llm import (
    jaccard_join,
    length_buckets,
    sanitisation,
    substring_dedup,
    toxicity,
)
from casetally.llm.columns import wrap_row
from casetally.llm.queries import TOXICITY_THRESHOLD, train_lexicon
from casetally.sources.scratch import stored_step


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, train_lexicon(spark, sf_dir), TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.SimilarityConfig(width=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans found in an earlier document, and drop documents this leaves empty."""
    deduped_df = substring_dedup.remove_repeats(_select_id_and_text(docs))
    return _with_new_text(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words"), docs
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers (PII) and the terms that reveal them."""
    return _with_new_text(sanitisation.sanitise(_select_id_and_text(docs)), docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of up to 4,096 words, with its text, length bucket and batch."""
    return length_buckets.pack(
        length_buckets.split_into_sequences(docs.drop("n_chars"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared scratch space."""

    @stored_step
    def run_stage(docs: DataFrame, stage) -> DataFrame:
        return stage(spark, docs, sf_dir)

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs


def _select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting other columns in ``row`` to avoid name collisions."""
    wrapped_df = wrap_row(docs, doc_id=col("doc_id"), text=col("text"))
    return wrapped_df.withColumn("row", col("row").dropFields("text"))


def _with_new_text(rewritten_df: DataFrame, docs: DataFrame) -> DataFrame:
    overrides = {"text": col("text"), "n_chars": length("text").cast("long")}
    columns = (
        overrides.get(name, col("row")[name]).alias(name) for name in docs.columns
    )
    return rewritten_df.select(*columns)
