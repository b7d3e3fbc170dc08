"""Executor-side shingling, global token orderings and prefix filters for the similarity join.

Two sets with enough overlap share a token in their prefixes under any common token ordering. Each
ordering therefore gives a filter with no false negatives, and so does their intersection.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from casetally.llm.words import mix64, window_hashes, word_hashes


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. A short text forms a single shingle."""
    hashes, offsets = word_hashes(pc.ascii_lower(texts))
    shingles = window_hashes(hashes, width)
    for start, end in pairwise(offsets.tolist()):
        if end - start < width:
            yield window_hashes(hashes[start:end], end - start) + (end - start)
        else:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            yield doc_shingles[
                np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
            ]


def get_counter_indices(tokens: np.ndarray, num_counters: int) -> np.ndarray:
    """Return each token's sketch counter index. ``num_counters`` must be a power of two."""
    return (tokens & (num_counters - 1)).view(np.int64)


@dataclass(frozen=True)
class PrefixFilters:
    """Prefix filters for one join. ``sketch`` holds hashed document frequencies of all shingles.

    Ordering 0 sorts tokens by ascending frequency. The other orderings group frequencies above
    ``noise`` into coarse buckets, and each permutes the tokens within a bucket differently.
    """

    width: int
    threshold: Fraction
    orders: int
    sketch: Broadcast
    noise: int

    def counts(self, tokens: np.ndarray) -> np.ndarray:
        """Return an upper bound on each token's document frequency."""
        return self.sketch.value[get_counter_indices(tokens, len(self.sketch.value))]

    def in_order(self, tokens: np.ndarray, order: int) -> np.ndarray:
        """Return the indices that sort ascending ``tokens`` into the given global ordering."""
        if order == 0:
            sort_keys = self.counts(tokens).astype(np.int64) << 32 | np.arange(
                len(tokens)
            )
            return np.sort(sort_keys) & 0xFFFFFFFF
        buckets = np.frexp(np.maximum(self.counts(tokens) - self.noise, 0))[1] // 3
        return np.lexsort((mix64(tokens + order), buckets))

    def posted_length(self, size: int) -> int:
        """Return the number of leading tokens to index: the prefix length plus a quarter."""
        return min(size, _prefix_length(size, self.threshold) + self._extension(size))

    def least_shared(self, size: int) -> int:
        """Return the minimum indexed-token overlap with any match: one, plus one per extra token."""
        min_overlap = size - _prefix_length(size, self.threshold) + 1
        return min(min_overlap, 1 + self._extension(min_overlap))

    def _extension(self, size: int) -> int:
        return _prefix_length(size, self.threshold) // 4


class Block:
    """A few hundred documents compared within one task. Pairs are filtered, then verified."""

    def __init__(self, sets: Sequence[np.ndarray], filters: PrefixFilters) -> None:
        self._filters = filters
        self._sizes = np.array([len(tokens) for tokens in sets])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._tokens, self._codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._sets = np.split(self._codes, self._starts[1:])

    def candidates(self) -> np.ndarray:
        """Return a boolean matrix of pairs ``i < j`` that pass the length and all prefix filters."""
        sizes, (numerator, denominator) = (
            self._sizes,
            self._filters.threshold.as_integer_ratio(),
        )
        mask = (sizes[:, None] <= sizes) & (
            sizes[:, None] * denominator >= sizes * numerator
        )
        np.fill_diagonal(mask, False)
        for order in range(self._filters.orders):
            if mask.any():
                mask &= self._prefixes_meet(order)
        return np.triu(mask | mask.T)

    def verified(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` similar enough to ``probe``, and their exact Jaccard scores."""
        in_probe = np.zeros(len(self._tokens), np.int32)
        in_probe[self._sets[probe]] = 1
        sizes = self._sizes[candidates]
        hits = in_probe[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        intersection = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        union = sizes + self._sizes[probe] - intersection
        numerator, denominator = self._filters.threshold.as_integer_ratio()
        is_match = intersection * denominator >= union * numerator
        return candidates[is_match], (intersection / union)[is_match]

    def _prefixes_meet(self, order: int) -> np.ndarray:
        """Return a matrix of whether ``i``, taken as the smaller set, shares a prefix token with ``j``.

        The overlap must cover a larger fraction of the smaller set, so its prefix is shorter.
        """
        sizes = self._sizes
        threshold = self._filters.threshold
        vocab_size = len(self._tokens)
        token_rank = np.empty(vocab_size, np.int64)
        token_rank[self._filters.in_order(self._tokens, order)] = np.arange(vocab_size)
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        ranks = (
            np.sort(set_ids * vocab_size + token_rank[self._codes])
            - set_ids * vocab_size
        )
        positions = np.arange(len(set_ids)) - self._starts[set_ids]
        in_long = positions < _prefix_length(sizes, threshold)[set_ids]
        in_short = (
            positions < _prefix_length(sizes, 2 * threshold / (1 + threshold))[set_ids]
        )
        is_shared = np.bincount(ranks[in_long], minlength=vocab_size) > 1
        columns = np.cumsum(is_shared)
        short_prefixes, long_prefixes = np.zeros(
            (2, len(sizes), columns[-1]), np.float32
        )
        for matrix, in_prefix in ((short_prefixes, in_short), (long_prefixes, in_long)):
            in_prefix &= is_shared[ranks]
            matrix[set_ids[in_prefix], columns[ranks[in_prefix]] - 1] = 1
        return short_prefixes @ long_prefixes.T > 0


def _prefix_length(size: int | np.ndarray, overlap_ratio: Fraction) -> int | np.ndarray:
    """Return the prefix length that guarantees a shared token at the given overlap ratio."""
    return (
        size
        * (overlap_ratio.denominator - overlap_ratio.numerator)
        // overlap_ratio.denominator
        + 1
    )
