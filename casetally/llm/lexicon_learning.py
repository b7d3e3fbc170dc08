"""Learning a toxicity lexicon from labelled documents: entries, weights, exceptions and scale."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    broadcast,
    col,
    concat,
    desc,
    explode,
    expr,
    left,
    length,
    lit,
    median,
    regexp_count,
    sequence,
    transform,
    xxhash64,
)

from casetally.llm.columns import column
from casetally.llm.folding import TextNormalizer
from casetally.llm.frames import Columns, with_arrow_columns, map_arrow_chunks
from casetally.llm.toxicity import Lexicon, Matcher
from casetally.llm.words import WORD
from casetally.sources.scratch import materialize, scratch_scope

# Added to every text's length, so that a very short one does not outweigh the others.
_LENGTH_PRIOR = 50
# Smoothing pseudo-count: every term gets this many occurrences in a clean text of median length.
_CLEAN_PRIOR = 2
_SHORTEST_STEM, _LONGEST_STEM = 3, 12
_MIN_TEXTS = 3
# Minimum for an entry's weighted coverage of toxic texts, multiplied by the odds of its weight.
_MIN_GAIN = 5


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 30_000,
    max_entries: int = 2_000,
    min_weight: float = 0.7,
) -> Lexicon:
    """Fit a lexicon on up to ``max_examples`` labelled documents, sampled by a hash of the id.

    Words and word stems are candidates. A candidate's weight is the share of its length-normalized
    frequency that comes from toxic texts. Of those that reach ``min_weight``, the ``max_entries``
    most frequent in toxic texts are pruned by greedy coverage of those texts. An entry and an
    adjacent word become an exception if they occur in several clean texts and no toxic one.

    Labels other than 0 and 1 and null ids are ignored, and examples are deduplicated. Without
    toxic examples the lexicon is empty and scores everything 0. Texts stay on the executors.
    """
    sampled_labels = (
        labels.select(
            column(doc_id).alias("id"), column(label).cast("int").alias("toxic")
        )
        .filter("id IS NOT NULL AND toxic IN (0, 1)")
        .orderBy(xxhash64("id"), "id", "toxic")
        .limit(max_examples)
    )
    texts = docs.select(column(doc_id).alias("id"), column(text).alias("text"))
    with scratch_scope(docs.sparkSession):
        examples = (
            texts.join(broadcast(sampled_labels), "id")
            .select("text", "toxic")
            .distinct()
        )
        examples = materialize(examples, "examples")
        candidates = _find_candidate_terms(examples, max_entries, min_weight)
        lexicon = Lexicon(_select_terms_greedily(examples, candidates))
        lexicon = replace(
            lexicon, exceptions=_learn_exceptions(examples, lexicon, max_entries)
        )
        return _calibrate_scale(examples, lexicon)


def _find_candidate_terms(
    examples: DataFrame, limit: int, min_weight: float
) -> dict[str, float]:
    def sum_word_frequencies(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        normalizer = TextNormalizer()
        for chunk in chunks:
            totals_by_label = (Counter(), Counter())
            for text, label in zip(
                chunk["text"].to_pylist(), chunk["toxic"].to_pylist()
            ):
                words = normalizer.fold(text).split()
                totals = totals_by_label[label]
                occurrence_weight = _density(len(words))
                for word, count in Counter(words).items():
                    totals[word] = totals.get(word, 0) + count * occurrence_weight
            for label, totals in enumerate(totals_by_label):
                unaccented = normalizer.without_accents(" ".join(totals)).split()
                yield list(totals), unaccented, [label] * len(totals), list(
                    totals.values()
                )

    def expand_terms(word_col: str) -> Column:
        sizes = sequence(lit(_SHORTEST_STEM), lit(_LONGEST_STEM))
        sizes = F.filter(sizes, lambda size: size <= length(word_col))
        stems = transform(sizes, lambda size: concat(left(word_col, size), lit("*")))
        return array_append(stems, col(word_col))

    median_words = examples.agg(median(regexp_count("text", lit(WORD)))).first()[0]
    prior_frequency = _CLEAN_PRIOR * _density(int(median_words or 0))
    sums = F.sum("toxic").alias("toxic"), F.sum("use").alias("use")
    terms = (
        map_arrow_chunks(
            examples,
            sum_word_frequencies,
            "word string, plain string, toxic long, use long",
        )
        .withColumn("toxic", expr("toxic * use"))
        .groupBy("word", "plain")
        .agg(*sums)
        .withColumn(
            "term", explode(array_union(expand_terms("word"), expand_terms("plain")))
        )
        .groupBy("term")
        .agg(*sums)
        .withColumn("weight", col("toxic") / (col("use") + prior_frequency))
        .filter(col("weight") >= min_weight)
    )
    top_terms = terms.orderBy(desc("toxic"), "term").limit(limit)
    return dict(top_terms.select("term", "weight").collect())


def _density(n_words: int) -> int:
    """Return one occurrence's weight in integer billionths, so that sums are order-independent."""
    return 10**9 // (n_words + _LENGTH_PRIOR)


def _select_terms_greedily(
    examples: DataFrame, candidates: dict[str, float]
) -> dict[str, float]:
    """Select terms greedily by their weighted coverage of the toxic texts.

    A text's weight is halved for each selected term it contains, so a rare word that only co-occurs
    with them in copies of one toxic text has almost no gain. Only one of a set of nested stems is
    selected, with ties going to the longest.
    """
    terms = sorted(candidates, key=lambda term: (-len(term.rstrip("*")), term))
    matcher = Matcher(Lexicon(candidates))
    term_index = {term: i for i, term in enumerate(terms)}

    def build_term_bitmaps(texts: pa.Array) -> Columns:
        has_term = np.zeros((len(texts), len(term_index)), bool)
        for row, text in zip(has_term, texts.to_pylist()):
            row[
                [
                    term_index[term]
                    for _, _, term in matcher.occurrences(matcher.fold(text))
                ]
            ] = True
        return [list(map(bytes, np.packbits(has_term, axis=1)))]

    if not terms:
        return {}
    toxic_examples = with_arrow_columns(
        examples.filter("toxic = 1"), ["text"], build_term_bitmaps, "held binary"
    )
    bitmaps = np.array(
        [bytearray(bitmap) for (bitmap,) in toxic_examples.select("held").collect()]
    )
    postings = [
        np.flatnonzero(has_term) for has_term in np.unpackbits(bitmaps, 1, len(terms)).T
    ]
    remaining = {
        term: rows for term, rows in zip(terms, postings) if len(rows) >= _MIN_TEXTS
    }
    text_weights, selected = np.ones(len(bitmaps)), {}
    while remaining:
        gains = {
            term: text_weights[rows].sum() * candidates[term]
            for term, rows in remaining.items()
        }
        eligible = [
            term
            for term in remaining
            if gains[term] >= _MIN_GAIN * (1 - candidates[term])
        ]
        if best := max(eligible, key=gains.get, default=None):
            selected[best] = candidates[best]
            text_weights[remaining[best]] /= 2
        remaining = {
            term: remaining[term]
            for term in eligible
            if term != best and not _either_subsumes(best, term)
        }
    return selected


def _either_subsumes(entry: str, term: str) -> bool:
    """Return whether either term is a wildcard stem matching every word that the other matches."""
    pairs = ((entry, term), (term, entry))
    return any(
        stem.endswith("*") and other.startswith(stem[:-1]) for stem, other in pairs
    )


def _learn_exceptions(
    examples: DataFrame, lexicon: Lexicon, limit: int
) -> tuple[str, ...]:
    matcher = Matcher(lexicon)

    def extract_phrases(normalized: str) -> list[str]:
        phrases = set()
        for start, end, _ in matcher.matches(normalized):
            if start > 1:
                phrases.add(normalized[normalized.rindex(" ", 0, start - 1) + 1 : end])
            if end < len(normalized) - 1:
                phrases.add(normalized[start : normalized.index(" ", end + 1)])
        return list(phrases)

    def extract_batch_phrases(texts: pa.Array) -> Columns:
        return [[extract_phrases(matcher.fold(text)) for text in texts.to_pylist()]]

    clean_phrases = (
        with_arrow_columns(
            examples, ["text"], extract_batch_phrases, "phrases array<string>"
        )
        .select(explode("phrases").alias("phrase"), "toxic")
        .groupBy("phrase")
        .agg(F.count("*").alias("texts"), F.max("toxic").alias("toxic"))
        .filter(f"texts >= {_MIN_TEXTS} AND toxic = 0")
    )
    return tuple(
        row.phrase for row in clean_phrases.orderBy(desc("texts"), "phrase").take(limit)
    )


def _calibrate_scale(examples: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit the scale by logistic regression on matched examples, regularized towards the default."""
    matcher = Matcher(lexicon)

    def assess_texts(texts: pa.Array) -> Columns:
        return list(zip(*map(matcher.assess, texts.to_pylist())))[:2]

    scored = with_arrow_columns(
        examples, ["text"], assess_texts, "evidence double, words long"
    )
    rows = scored.filter("evidence > 0").selectExpr(
        "1", "ln(evidence)", "-ln(words)", "toxic"
    )
    training_data = np.array(sorted(rows.collect()), float).reshape(-1, 4)
    features = training_data[:, :3]
    labels = training_data[:, 3]
    default_coefs = np.array(
        [lexicon.bias, lexicon.evidence_power, lexicon.length_power]
    )
    l2_penalty = np.diag([0.1, 1.0, 4.0])
    coefs = default_coefs.copy()
    # A fixed upper bound on the Hessian makes every step reduce the loss, even on separable data.
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + l2_penalty)
    for _ in range(2_000):
        residuals = labels - (1 + np.tanh(features @ coefs / 2)) / 2
        coefs += inv_hessian_bound @ (
            features.T @ residuals - l2_penalty @ (coefs - default_coefs)
        )
    bias, evidence_power, length_power = coefs.tolist()
    return replace(
        lexicon, bias=bias, evidence_power=evidence_power, length_power=length_power
    )
