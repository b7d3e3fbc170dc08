"""Word tokenization and 64-bit n-gram fingerprints. Only ASCII whitespace separates words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# These regexes behave the same in Python and Spark.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the offsets that delimit each text's words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    cumulative_counts = np.concatenate([[0], np.cumsum(is_word)])
    return tokens.filter(is_word), cumulative_counts[token_lists.offsets.to_numpy()]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`split_words`, with a hash in place of each word."""
    words, offsets = split_words(texts)
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()], offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint each window of ``width`` hashes. Results are not comparable across widths."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix64(left * _GOLDEN_GAMMA + right)
    )


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each window of ``width`` values by doubling subwindows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
