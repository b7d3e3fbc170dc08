"""Redact personal data (PII) and the terms that reveal it according to corpus statistics.

A term ``t`` discloses the fraction ``PMI(e, t) / IC(e)`` of an entity ``e``, where
``IC(e) = -log p(e)`` and ``PMI(e, t) = log p(e, t) / (p(e) p(t))``. At 1, the term fully identifies
the entity (Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization", 2016). Probabilities are fractions of all documents, and ``p(e, t)`` counts the
documents in which the term and the entity co-occur at any distance.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_contains,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    log,
    md5,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from casetally.llm.columns import column, unique_column_name
from casetally.llm.frames import Columns, with_arrow_columns, map_arrow_chunks
from casetally.llm.identifiers import Span, find_identifiers
from casetally.operators.joins import null_safe_join
from casetally.sources.scratch import materialize, stored_step

_TERM = re.compile(r"\w+")
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_PROFILE_SCHEMA = (
    "digest binary, contexts array<struct<entity: string, near: array<string>>>, "
    "outside array<string>, inside array<string>"
)
_TERMS_PER_TASK = 400_000


def truncated(term: str) -> str | None:
    """Apply the default generalisation: ``springfield`` becomes ``spr*``, ``94107`` becomes ``941*``."""
    return f"{term[:3]}*" if len(term) > 4 else None


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for which entities to protect and how much a term may disclose about them.

    Entities are the identifiers found by :mod:`casetally.llm.identifiers`, plus the ``protected``
    names or phrases, matched case-insensitively. Terms are lowercased alphanumeric tokens. A term
    is revealing if its disclosure of an entity is at least ``threshold`` and they co-occur, at any
    distance, in ``min_texts`` distinct texts. One text is enough by default, since a very rare
    word next to an address tends to be a name. But if they co-occur in only one text, the term must
    be within ``context_words`` of the entity, or every rare word in that text would be flagged.
    ``broader`` maps a term to its next more general term, or None, e.g. a taxonomy's ``dict.get``.
    """

    protected: Sequence[str] = ()
    threshold: float = 0.9
    context_words: int = 10
    min_texts: int = 1
    broader: Callable[[str], str | None] = truncated

    def entities(self, text: str) -> list[Span]:
        """Return the spans of the text's identifiers, followed by those of its protected phrases."""
        phrases = self._phrases.finditer(text) if any(self.protected) else ()
        return find_identifiers(text) + [
            ("protected", *phrase.span()) for phrase in phrases
        ]

    def concepts(self, words: Collection[str]) -> set[str]:
        """Return the lowercased words and all of their transitive generalisations."""
        concepts = frontier = set(map(str.lower, words))
        while frontier := set(filter(None, map(self.broader, frontier))) - concepts:
            concepts |= frontier
        return concepts

    def contexts(self, text: str) -> dict[str, set[str]]:
        """Map each entity in the text to the concepts in its mentions' context windows."""
        mentions = self.entities(text)
        words = _find_words_outside_spans(text, mentions) if mentions else []
        starts = [word.start() for word in words]
        radius = self.context_words
        words_by_entity: dict[str, set[str]] = {}
        for kind, start, end in mentions:
            value = text[start:end].lower()
            word_idx = bisect_left(starts, start)
            value = re.sub("[^0-9]", "", value) if kind in ("card", "phone") else value
            window = words[max(0, word_idx - radius) : word_idx + radius]
            words_by_entity.setdefault(f"{kind}:{value}", set()).update(
                word[0] for word in window
            )
        return {
            entity: self.concepts(context)
            for entity, context in words_by_entity.items()
        }

    def rewrite(
        self, text: str | None, revealing_terms: set[str]
    ) -> tuple[str | None, list[Span]]:
        """Redact entities and ``revealing_terms``; return the new text and their original spans."""
        if not text:
            return text, []
        spans = self.entities(text)
        edits = [(start, end, f"[{kind.upper()}]") for kind, start, end in spans]
        for word in _find_words_outside_spans(text, spans) if revealing_terms else ():
            if (term := word[0].lower()) in revealing_terms:
                generalisation = self._safe_generalisation(term, revealing_terms)
                spans.append(("term", *word.span()))
                edits.append((*word.span(), generalisation or "[REMOVED]"))
        parts, offset = [], 0
        for start, end, replacement in sorted(edits):
            parts += [text[offset:start], replacement] if start >= offset else []
            offset = max(offset, end)
        return "".join(parts) + text[offset:], spans

    def _safe_generalisation(
        self, term: str | None, revealing_terms: Collection[str]
    ) -> str | None:
        visited = set()
        while term in revealing_terms and term not in visited:
            visited.add(term)
            term = self.broader(term)
        return None if term in visited else term

    @cached_property
    def _phrases(self) -> re.Pattern:
        longest_first = sorted(filter(None, self.protected), key=len, reverse=True)
        return re.compile(
            rf"(?<!\w)(?:{'|'.join(map(re.escape, longest_first))})(?!\w)", re.I
        )


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    text: str = "text",
    everywhere: bool = False,
) -> DataFrame:
    """Redact ``text`` and add ``spans``: ``(kind, start, end)`` in code points of the original text.

    Each entity is replaced by a placeholder for its kind, such as ``[EMAIL]``; overlapping entities
    share one. Each revealing term is replaced by its nearest non-revealing generalisation, or by
    ``[REMOVED]`` if there is none. Terms are replaced throughout each text that contains the
    entity, so texts without personal data are unchanged and are not shuffled. With ``everywhere``,
    terms are replaced in all texts.

    Spans are ordered by kind (email, ip, card, phone, protected, term), then by start. Null and
    empty texts are kept, with no spans. Duplicate rows are kept and redacted identically. Empty
    input gives empty output. An existing ``spans`` column is replaced; all other columns are kept.
    """
    flag_col, digest_col, terms_col = (
        unique_column_name(docs, stem) for stem in ("exposed", "digest", "terms")
    )

    def has_entities(texts: pa.Array) -> Columns:
        return [
            [
                everywhere or bool(policy.entities(value or ""))
                for value in texts.to_pylist()
            ]
        ]

    def redact_batch(texts: pa.Array, revealing_terms: pa.Array) -> Columns:
        term_sets = (set(values or ()) for values in revealing_terms.to_pylist())
        return list(zip(*map(policy.rewrite, texts.to_pylist(), term_sets)))

    flagged = with_arrow_columns(docs, [text], has_entities, f"{flag_col} boolean")
    exposed = (
        docs
        if everywhere
        else materialize(flagged.filter(flag_col).drop(flag_col), "exposed")
    )
    texts, exposed_texts = (
        df.select(column(text).alias("text")) for df in (docs, exposed)
    )
    revealing_terms = _revealing_terms(texts, exposed_texts, policy, everywhere).toDF(
        digest_col, terms_col
    )
    exposed = exposed.withColumn(digest_col, _digest(column(text)))
    exposed = null_safe_join(
        exposed, revealing_terms.hint("shuffle_hash"), [digest_col]
    )
    redacted = with_arrow_columns(
        exposed,
        [text, terms_col],
        redact_batch,
        f"`{text}` string, spans {_SPANS_SCHEMA}",
    )
    redacted = redacted.drop(digest_col, terms_col)
    if everywhere:
        return redacted
    unchanged = flagged.filter(f"NOT {flag_col}").drop(flag_col)
    return redacted.union(unchanged.withColumn("spans", array().cast(_SPANS_SCHEMA)))


def compute_disclosures(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    text: str = "text",
) -> DataFrame:
    """Return ``(entity, term, disclosure)`` for pairs that co-occur in enough texts, for auditing.

    An entity that occurs in every document has no information to disclose and scores 0.
    """
    texts = docs.select(column(text).alias("text"))
    return _score_disclosures(texts, _profiles(texts, policy), policy)


@stored_step
def _revealing_terms(
    texts: DataFrame, exposed: DataFrame, policy: SanitisationPolicy, everywhere: bool
) -> DataFrame:
    """Return the terms to redact, keyed by text digest. Texts with no such terms are omitted."""

    def extract_concepts(values: pa.Array) -> Columns:
        return [
            [
                list(policy.concepts(_TERM.findall(text or "")))
                for text in values.to_pylist()
            ]
        ]

    profiles = _profiles(exposed, policy)
    revealing_pairs = _score_disclosures(texts, profiles, policy).filter(
        col("disclosure") >= policy.threshold
    )
    doc_terms = _cooccurrences(profiles).filter("place != 'inside'")
    join_keys = ["entity", "term"]
    if everywhere:
        doc_terms = with_arrow_columns(
            exposed, ["text"], extract_concepts, "terms array<string>"
        )
        join_keys = ["term"]
        doc_terms = doc_terms.select(
            _digest(col("text")).alias("digest"), explode("terms").alias("term")
        )
    matched = null_safe_join(doc_terms, revealing_pairs, join_keys, "left_semi")
    return matched.groupBy("digest").agg(collect_set("term").alias("terms"))


@stored_step
def _profiles(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return one row per distinct text with entities, with its ``digest`` and row count (``copies``).

    ``contexts`` holds the concepts near each entity, and ``recurring`` lists the entities that also
    occur in another text. ``outside`` holds the concepts found outside entity spans, and ``inside``
    holds those found only within them.
    """

    def profile_texts(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            rows = []
            for text, digest in zip(
                chunk["text"].to_pylist(), chunk["digest"].to_pylist()
            ):
                if contexts := policy.contexts(text or ""):
                    entity_contexts = [
                        (entity, list(terms)) for entity, terms in contexts.items()
                    ]
                    words = _find_words_outside_spans(text, policy.entities(text))
                    outside = policy.concepts([word[0] for word in words])
                    inside = policy.concepts(_TERM.findall(text)) - outside
                    rows.append((digest, entity_contexts, list(outside), list(inside)))
            yield list(zip(*rows))

    hashed_texts = texts.withColumn("digest", _digest(col("text")))
    documents = materialize(
        map_arrow_chunks(hashed_texts, profile_texts, _PROFILE_SCHEMA), "documents"
    )
    entities = documents.select(
        "digest", explode("contexts.entity").alias("entity")
    ).distinct()
    shared = null_safe_join(
        entities,
        entities.groupBy("entity").count().filter("count > 1"),
        ["entity"],
        "semi",
    )
    recurring = shared.groupBy("digest").agg(collect_list("entity").alias("recurring"))
    # Collapse duplicate texts into a count before exploding their terms.
    distinct = documents.groupBy("digest").agg(
        count("*").alias("copies"),
        *(any_value(name).alias(name) for name in ("contexts", "outside", "inside")),
    )
    return distinct.join(recurring, "digest", "left")


def _cooccurrences(profiles: DataFrame) -> DataFrame:
    """Explode profiles into ``(digest, copies, entity, place, term)`` rows.

    ``place`` is ``near``, ``far`` or ``inside``. An entity that occurs in a single text can only be
    revealed by nearby terms, so its other pairs are skipped.
    """
    is_recurring = array_contains("recurring", col("entity"))
    terms_by_place = create_map(
        *(lit("near"), col("near")),
        *(lit("far"), when(is_recurring, array_except("outside", "near"))),
        *(lit("inside"), when(is_recurring, col("inside"))),
    )
    return (
        profiles.select("*", inline("contexts"))
        .select(
            "digest",
            "copies",
            "entity",
            explode(terms_by_place).alias("place", "terms"),
        )
        .select("digest", "copies", "entity", "place", explode("terms").alias("term"))
    )


def _score_disclosures(
    texts: DataFrame, profiles: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    # Words inside an entity span count towards p(e, t) and p(t), but not towards ``min_texts``.
    pairs = (
        _cooccurrences(profiles)
        .groupBy("entity", "term")
        .agg(
            F.sum("copies").alias("together"),
            count("*").alias("texts"),
            count_if(col("place") != "inside").alias("accompanied"),
            bool_or(col("place") == "near").alias("near"),
        )
        .filter(col("accompanied") >= max(1, policy.min_texts))
        .filter("near OR texts > 1")
        .withColumn("key", xxhash64("term"))
    )
    entities = profiles.select("copies", explode("contexts.entity").alias("entity"))
    entity_counts = entities.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    pair_stats = null_safe_join(pairs, entity_counts, ["entity"])
    # Common words occur near most entities, so this join key is skewed.
    pair_stats = null_safe_join(
        pair_stats, _compute_document_frequencies(texts, policy), ["key"], "inner"
    )
    information_content = log(texts.count() / col("with_entity"))
    pmi = information_content + log(col("together") / col("with_term"))
    disclosure = coalesce(try_divide(pmi, information_content), lit(0.0))
    return pair_stats.select("entity", "term", disclosure.alias("disclosure"))


def _compute_document_frequencies(
    texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Count documents per concept hash, pre-aggregating within each task before the shuffle."""

    def count_concepts(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_counts = Counter()
        for chunk in chunks:
            for text in chunk["text"].drop_null().to_pylist():
                doc_counts.update(policy.concepts(_TERM.findall(text)))
            if len(doc_counts) > _TERMS_PER_TASK:
                yield list(doc_counts), list(doc_counts.values())
                doc_counts.clear()
        yield list(doc_counts), list(doc_counts.values())

    partial_counts = map_arrow_chunks(
        texts, count_concepts, "term string, documents long"
    )
    return partial_counts.groupBy(xxhash64("term").alias("key")).agg(
        F.sum("documents").alias("with_term")
    )


def _find_words_outside_spans(text: str, spans: Sequence[Span]) -> list[re.Match]:
    words, offset = [], 0
    for start, end in sorted(span[1:] for span in spans):
        words += _TERM.finditer(text, offset, start)
        offset = max(offset, end)
    return [*words, *_TERM.finditer(text, offset)]


def _digest(text: Column) -> Column:
    return unhex(md5(text))
