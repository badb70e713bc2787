"""Encode unit vectors as binary codes with iterative quantisation (ITQ) for LSH bucketing.

See Gong and Lazebnik, "Iterative Quantization", CVPR 2011. A rotation yields at most one bit per
dimension, so each code concatenates several rotations with independent random initialisations.
"""

import math
from dataclasses import dataclass

import numpy as np

_ROWS_PER_KEY = 32
_MIN_CODE_BITS = 256
_MAX_ROTATION_BITS = 128
_ITERATIONS = 25
_TRIAL_PAIRS = 4096
_MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class Quantiser:
    """Fitted ITQ model. Candidate pairs share a key and are within Hamming distance `radius`."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of bits."""
        return (unit_vectors - self.centre) @ self.projection > 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Split each code into bands of `key_bits` bits and return one key per hash table."""
        bands = bits[:, : self.tables * self.key_bits].reshape(
            len(bits), self.tables, self.key_bits
        )
        return bands @ (1 << np.arange(self.key_bits))


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimises the binary quantisation error of the points.

    Alternates between assigning points to their nearest hypercube vertices and solving the
    orthogonal Procrustes problem for that assignment.
    """
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray, n_vectors: int, min_cosine: float, recall: float
) -> Quantiser:
    """Fit a quantiser with the target `recall` on a sample drawn from `n_vectors` unit vectors.

    The key length is chosen to keep buckets small. Half the sample trains the rotations. The other
    half is paired with synthetic neighbours at exactly `min_cosine`, the worst case, and hash
    tables are added until those pairs meet the target recall. If the code is too short for that,
    the keys are shortened instead, so recall is never traded for speed.
    """
    rng = np.random.default_rng(0)
    train_vectors = _generate_synthetic_pairs(sample[::2], min_cosine, rng)[1]
    # Cosine is measured at the origin. Cap the centring shift so close vectors keep similar codes.
    centre = train_vectors.mean(axis=0)
    centre /= max(1, np.linalg.norm(centre) / _MAX_CENTRE_NORM)
    centred = train_vectors - centre
    pca_axes = np.linalg.eigh(centred.T @ centred)[1][:, -_MAX_ROTATION_BITS:]

    max_key_bits = max(0, math.ceil(math.log2(n_vectors / _ROWS_PER_KEY)))
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** max_key_bits
    code_bits = max(
        _MIN_CODE_BITS, 1.5 * max_key_bits * -math.log(1 - recall) / collision_prob
    )
    rotations = range(math.ceil(code_bits / pca_axes.shape[1]))
    projection = np.hstack(
        [pca_axes @ learn_rotation(centred @ pca_axes, rng) for _ in rotations]
    )

    eval_pairs = _generate_synthetic_pairs(
        sample[1::2] if len(sample) > 1 else sample, min_cosine, rng
    )
    mismatches = np.not_equal(
        *((vectors - centre) @ projection > 0 for vectors in eval_pairs)
    )
    key_bits, n_tables = _choose_table_layout(mismatches, max_key_bits, recall)
    used_bits = 8 * math.ceil(max(_MIN_CODE_BITS, key_bits * n_tables) / 8)
    distances = mismatches[:, :used_bits].sum(axis=1)
    radius = math.ceil(distances.max() + 2 * distances.std())
    return Quantiser(centre, projection[:, :used_bits], key_bits, n_tables, radius)


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _generate_synthetic_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with neighbours at `cosine`, each rotated toward another sample."""
    sources, targets = rng.choice(sample, (2, _TRIAL_PAIRS))
    directions = targets + 0.25 * normalise_rows(rng.standard_normal(targets.shape))
    directions = normalise_rows(
        directions - (directions * sources).sum(axis=1, keepdims=True) * sources
    )
    return sources, cosine * sources + math.sqrt(1 - cosine**2) * directions


def _choose_table_layout(
    mismatches: np.ndarray, max_key_bits: int, recall: float
) -> tuple[int, int]:
    for key_bits in range(max_key_bits, 0, -1):
        n_tables = mismatches.shape[1] // key_bits
        missed = (
            mismatches[:, : n_tables * key_bits]
            .reshape(-1, n_tables, key_bits)
            .any(axis=2)
        )
        cumulative_recall = 1 - np.logical_and.accumulate(missed, axis=1).mean(axis=0)
        if cumulative_recall[-1] >= recall:
            return key_bits, int(np.argmax(cumulative_recall >= recall)) + 1
    return 0, 1
