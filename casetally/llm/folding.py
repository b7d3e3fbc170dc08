"""Normalize obfuscated spellings to a canonical form, so a lexicon needs one entry per word."""

import re
import sys
import unicodedata
from collections.abc import Callable

import numpy as np

# Cyrillic, Greek and Latin homoglyphs, keyed by the Latin letter they resemble. Lowercase L looks
# like uppercase I, so both normalize to the same letter.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒьЬ",
    "c": "сСϲ",
    "d": "ԁđ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙılLłӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "оОοΟø",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥγ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "i",
}

_HOMOGLYPH_TO_LATIN = {
    letter: latin for latin, letters in HOMOGLYPHS.items() for letter in letters
}
_HOMOGLYPH_TO_LATIN = {
    letter.lower(): latin for letter, latin in _HOMOGLYPH_TO_LATIN.items()
} | _HOMOGLYPH_TO_LATIN
_LEET_TRANSLATION = str.maketrans(LEET_SUBSTITUTIONS)
_LEET_RUN_PATTERN = re.compile(
    "[{0}][{0}]*".format(re.escape("".join(LEET_SUBSTITUTIONS)))
)
_SPACES = re.compile("  +")
_PUNCTUATION = "!|"
_UNKNOWN, _DROPPED = 0, 1


class TextNormalizer:
    """Normalizes text using lazily populated code point lookup tables."""

    def __init__(self) -> None:
        self._letters = _TranslationTable(_normalize_letter)
        self._bases = _TranslationTable(_base_letter)

    def fold(self, text: str | None) -> str:
        """Return the normalized words of ``text``, with one space before, between and after them.

        Normalizes case, styled letters and homoglyphs, and drops invisible characters. Leetspeak is
        decoded only in words that contain letters, so numbers are preserved.
        """
        normalized = self._letters(unicodedata.normalize("NFKC", f" {text or ''} "))
        return _SPACES.sub(" ", _LEET_RUN_PATTERN.sub(_decode_leet, normalized))

    def without_accents(self, normalized: str) -> str:
        """Strip accents from normalized text, preserving character offsets."""
        return normalized if normalized.isascii() else self._bases(normalized)


class _TranslationTable:
    """A vectorized ``str.translate`` backed by a per-character mapping function."""

    def __init__(self, translate: Callable[[str], str]) -> None:
        self._translate = translate
        self._table = np.zeros(sys.maxunicode + 1, np.uint32)

    def __call__(self, text: str) -> str:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        result = self._table.take(code_points)
        if result.min() <= _DROPPED:
            for code_point in set(code_points[result == _UNKNOWN].tolist()):
                self._table[code_point] = ord(
                    self._translate(chr(code_point)) or chr(_DROPPED)
                )
            result = self._table.take(code_points)
            result = result[result != _DROPPED]
        return result.tobytes().decode("utf-32-le")


def _base_letter(character: str) -> str:
    base, *marks = unicodedata.normalize("NFD", character)
    return base if all(map(unicodedata.combining, marks)) else character


def _normalize_letter(character: str) -> str:
    base = _base_letter(character)
    category = unicodedata.category(character)
    if category == "Cf" or unicodedata.combining(character):
        return ""
    if category[0] not in "LMN" and character not in LEET_SUBSTITUTIONS:
        return " "
    return _HOMOGLYPH_TO_LATIN.get(base) or _HOMOGLYPH_TO_LATIN.get(
        base.lower(), character.lower()[0]
    )


def _decode_leet(run: re.Match) -> str:
    leet_chars = run[0]
    starts_word = run.string[run.start() - 1] == " "
    ends_word = run.string[run.end()] == " "
    if starts_word and ends_word:
        return "".join(filter(str.isdigit, leet_chars))
    return (leet_chars.rstrip(_PUNCTUATION) if ends_word else leet_chars).translate(
        _LEET_TRANSLATION
    )
