"""Queries that run each corpus operator on a full table in a folder, with production settings.

Texts and token lists are reported as digests, so that two runs can be compared cheaply.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from casetally.llm import (
    byte_bpe,
    embedding_dedup,
    graph_search,
    hilbert_shards,
    identifiers,
    jaccard_join,
    length_buckets,
    lexicon_learning,
    nn_descent,
    sanitisation,
    substring_dedup,
    toxicity,
)
from casetally.llm.words import SPACE
from casetally.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7


def hilbert_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by language, source and size."""
    content = _text().cast("binary")
    doc_stats = _read_table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "source",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    sharded = hilbert_shards.assign_hilbert_shards(
        materialize(doc_stats, "measured"),
        ["lang", "source", "size"],
        shards=16,
        tie_break=["text_crc32", "doc_id"],
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    config = jaccard_join.SimilarityConfig(width=3, threshold=0.9)
    return jaccard_join.similarity_classes(
        _read_table(spark, folder, "documents"), config
    )


def graph_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = _read_table(spark, folder, "embeddings")
    index = nn_descent.build_index(embeddings)
    return graph_search.search(index, embeddings.filter("vec_id % 20 = 0"), k=20)


def length_bucket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Split documents into sequences of up to 4,096 words and assign each a bucket and batch."""
    docs = _read_table(spark, folder, "documents").select("doc_id", "text")
    sequences = length_buckets.split_into_sequences(docs).drop("text")
    return length_buckets.pack(materialize(sequences, "sequences"))


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and then decode every text. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer = byte_bpe.Tokenizer(spark, byte_bpe.read_ranks(path))
    encoded = tokenizer.encode(
        _read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return tokenizer.decode(encoded.drop("text")).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's spans of personal identifiers and of terms that would reveal them."""
    docs = _read_table(spark, folder, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return sanitisation.sanitise(docs).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.KINDS
        ),
        sha2(format_spans(filter_spans(*identifiers.KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9 and pick one per cluster to keep."""
    return embedding_dedup.near_duplicate_classes(
        _read_table(spark, folder, "embeddings"), 0.9
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the 50-word windows that occur in an earlier document."""
    docs = _read_table(spark, folder, "documents").select("doc_id", "text")
    normalised_text = trim(regexp_replace(_text(), f"{SPACE}(?:{SPACE}+|(?<! ))", " "))
    return substring_dedup.remove_repeats(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity using a lexicon trained without the held-out labels."""
    docs = _read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, train_lexicon(spark, folder)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def train_lexicon(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    """Train a lexicon on the folder's labelled documents, excluding the held-out set."""
    labels = _read_table(spark, folder, "labels").filter(~_is_held_out())
    return lexicon_learning.learn_lexicon(
        _read_table(spark, folder, "documents"), labels
    )


def _read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _text() -> Column:
    return coalesce("text", lit(""))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
