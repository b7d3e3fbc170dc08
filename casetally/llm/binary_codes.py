"""Binary codes learned by iterative quantization (ITQ) and split into multi-index hash tables.

The rotation follows Gong and Lazebnik, "Iterative quantization", 2011. The hash tables follow
Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012.
"""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np

from casetally.llm.vectors import l2_normalize

_COMPONENTS = 128
_ITERATIONS = 25
_SHORTEST_CODE, _LONGEST_CODE = 192, 2048
_TRIAL_PAIRS = 4_000
# Cap the norm of the subtracted mean to avoid inflating the angles between vectors close to it.
_MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class Codebook:
    """Maps vectors to binary codes and hash table keys.

    Each of a code's first ``tables`` substrings of ``key_bits`` bits is its key in one table. Two
    vectors are a candidate pair if they share a key and their codes are within Hamming distance
    ``radius``. Codes that differ in fewer bits than there are tables always share a key.
    """

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int
    radius: int

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of booleans."""
        return (l2_normalize(vectors) - self.centre) @ self.projection > 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Return each code's integer key in each hash table."""
        substrings = bits[:, : self.tables * self.key_bits].reshape(
            len(bits), self.tables, self.key_bits
        )
        return substrings @ (1 << np.arange(self.key_bits))


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimizes the quantization error, from a random initialization.

    Alternates between assigning rows to the nearest hypercube vertex and solving for the rotation.
    """
    rotation = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return rotation


def fit_codebook(
    sample: np.ndarray, threshold: float, recall: float, key_bits: int
) -> Codebook:
    """Fit a codebook that reaches ``recall`` on pairs whose cosine similarity equals ``threshold``.

    Recall is estimated on trial pairs generated from the sample. Rotations are added until the code
    fills enough tables. If the code length limit is reached first, the keys are shortened instead.
    """
    rng, sample = np.random.default_rng(0), l2_normalize(sample)
    centre = sample.mean(axis=0)
    centre *= _MAX_CENTRE_NORM / max(_MAX_CENTRE_NORM, np.linalg.norm(centre))
    centred = sample - centre
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -_COMPONENTS:]
    anchors, neighbours = (
        side - centre for side in _generate_trial_pairs(sample, threshold, rng)
    )

    def learn_projections(num_bits: int) -> list[np.ndarray]:
        rotation_indices = range(ceil(num_bits / principal_axes.shape[1]))
        return [
            principal_axes @ learn_rotation(centred @ principal_axes, rng)
            for _ in rotation_indices
        ]

    projection = np.hstack(learn_projections(_SHORTEST_CODE))
    while True:
        bit_diffs = (anchors @ projection > 0) != (neighbours @ projection > 0)
        max_tables = projection.shape[1] // key_bits if key_bits else 1
        key_matches = (
            ~bit_diffs[:, : max_tables * key_bits]
            .reshape(len(bit_diffs), max_tables, key_bits)
            .any(axis=2)
        )
        cumulative_recall = np.logical_or.accumulate(key_matches, axis=1).mean(axis=0)
        if cumulative_recall[-1] >= recall:
            num_tables = 1 + int(np.argmax(cumulative_recall >= recall))
            radius = int(bit_diffs.sum(axis=1).max())
            return Codebook(centre, projection, num_tables, key_bits, radius)
        if projection.shape[1] < _LONGEST_CODE:
            projection = np.hstack(
                [projection, *learn_projections(projection.shape[1] // 3)]
            )
        else:
            key_bits -= 1


def _generate_trial_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled vectors and a synthetic neighbour of each at the given cosine similarity.

    Each neighbour is its sampled vector rotated in a direction in which the data varies.
    """
    anchors, directions = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
    directions = directions + 0.1 * l2_normalize(rng.standard_normal(directions.shape))
    directions -= anchors * (directions * anchors).sum(axis=1, keepdims=True)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + sqrt(1 - cosine**2) * directions
