"""Toxicity scoring with a weighted lexicon, matched in one pass over each normalized text."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from casetally.llm.columns import column, unique_column_name
from casetally.llm.folding import TextNormalizer
from casetally.llm.frames import Columns, with_arrow_columns


@dataclass(frozen=True)
class Lexicon:
    """Toxic words and phrases with positive weights, and harmless phrases that contain them.

    Entries match whole words; a trailing ``*`` makes an entry a prefix match. Entries without
    accents are accent-insensitive, while entries with accents require those exact accents.

    The evidence in a text is the sum of its matches' weights. Its odds of being toxic are
    ``exp(bias) * evidence ** evidence_power / n_words ** length_power``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = 7.0
    evidence_power: float = 3.0
    length_power: float = 1.5

    def score(self, evidence: float, n_words: int) -> float:
        """Return the probability that a text is toxic, or 0 if there is no evidence."""
        if evidence <= 0:
            return 0.0
        log_ratio = self.evidence_power * math.log(
            evidence
        ) - self.length_power * math.log(n_words)
        return (1 + math.tanh((self.bias + log_ratio) / 2)) / 2


class Matcher:
    """Match a lexicon's entries and exceptions with one lazily built Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon

    def fold(self, text: str | None) -> str:
        """Normalize a text for :meth:`occurrences` and :meth:`matches`."""
        return self._folder.fold(text)

    def occurrences(self, normalized: str) -> Iterator[tuple[int, int, str | None]]:
        """Yield each match's start, end of its last word, and entry (None for an exception)."""
        unaccented = self._folder.without_accents(normalized)
        for last_index, (key, spellings) in (
            self._automaton.iter(unaccented) if len(self._automaton) else ()
        ):
            start = last_index + 1 - len(key)
            for spelling in {
                key,
                normalized[start : last_index + 1],
            } & spellings.keys():
                yield start + 1, normalized.index(" ", last_index), spellings[spelling]

    def matches(self, normalized: str) -> list[tuple[int, int, str]]:
        """Return the matches that are not contained in an exception or in another match."""
        candidates = sorted(self.occurrences(normalized), key=_match_sort_key)
        maximal_matches, max_end = [], 0
        for start, end, entry in candidates:
            if end > max_end and entry is not None:
                maximal_matches.append((start, end, entry))
            max_end = max(max_end, end)
        return maximal_matches

    def assess(self, text: str | None) -> tuple[float, int, list[str]]:
        """Return a text's total match weight, word count and distinct matched entries."""
        normalized = self.fold(text)
        entries = [entry for _, _, entry in self.matches(normalized)]
        evidence = math.fsum(self._lexicon.weights[entry] for entry in entries)
        return evidence, normalized.count(" ") - 1, sorted(set(entries))

    @cached_property
    def _folder(self) -> TextNormalizer:
        return TextNormalizer()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        weights = self._lexicon.weights
        phrases = [(entry, entry) for entry in sorted(weights, key=weights.get)]
        for phrase, entry in phrases + [
            (phrase, None) for phrase in self._lexicon.exceptions
        ]:
            spelling = (
                self.fold(phrase).rstrip()
                if phrase.endswith("*")
                else self.fold(phrase)
            )
            if spelling.strip():
                key = self._folder.without_accents(spelling)
                _, spellings = automaton.get(key, (key, {}))
                automaton.add_word(key, (key, spellings | {spelling: entry}))
        automaton.make_automaton()
        return automaton


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, *, text: str = "text"
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``matched``, the lexicon entries found in the text.

    Scoring uses the full text and no other column. Null, empty and unmatched texts score 0. Rows
    are scored independently without a shuffle, so duplicates are preserved and empty input gives
    empty output. The new columns overwrite columns of the same name.
    """
    matcher = Matcher(lexicon)

    def score_batch(texts: pa.Array) -> Columns:
        evidence, word_counts, entries = zip(*map(matcher.assess, texts.to_pylist()))
        return list(map(lexicon.score, evidence, word_counts)), entries

    return with_arrow_columns(
        docs, [text], score_batch, "score double, matched array<string>"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7, *, text: str = "text"
) -> DataFrame:
    """Keep rows that :func:`score_toxicity` scores below ``threshold``, with columns unchanged."""
    temp_names = {
        name: unique_column_name(docs, name.lower())
        for name in docs.columns
        if name.lower() in ("score", "matched")
    }
    scored = score_toxicity(
        docs.withColumnsRenamed(temp_names), lexicon, text=temp_names.get(text, text)
    )
    non_toxic = scored.filter(column("score") < threshold).drop("score", "matched")
    return non_toxic.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


def _match_sort_key(match: tuple[int, int, str | None]) -> tuple:
    """Order by span; for equal spans, put exceptions first, then the most specific entry."""
    start, end, entry = match
    return start, -end, entry is not None, -len((entry or "").rstrip("*")), entry or ""
