"""MinHash signatures of word n-grams, banded for locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from arcloom.llm import arrays
from arcloom.llm.hashing import RollingHash, mix


class Banding(NamedTuple):
    """LSH parameters. Two texts are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Choose the most rows per band that still reach ``recall``, minimising false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1], and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


def compute_shingle_bounds(
    offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end word indices of each n-gram, and the per-text n-gram offsets.

    A text with fewer than ``n`` words, including an empty one, has one n-gram of all its words.
    """
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - n + 1, 1)
    starts = arrays.expand_ranges(offsets[:-1], counts)
    return (
        starts,
        starts + np.repeat(np.minimum(n_words, n), counts),
        arrays.lengths_to_offsets(counts),
    )


def compute_band_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int, banding: Banding
) -> np.ndarray:
    """Compute LSH band hashes from ``word_hashes``, one row per text and one column per band."""
    starts, ends, shingle_offsets = compute_shingle_bounds(offsets, n)
    shingles = mix(RollingHash(word_hashes).between(starts, ends)).astype(np.uint32)

    # An odd multiplier permutes the 32-bit integers, and the shingle hashes are already mixed.
    salts = mix(np.arange(banding.bands * banding.rows))
    signatures = np.empty((len(salts), len(offsets) - 1), np.uint64)
    permuted = np.empty_like(shingles)
    for row, multiplier in zip(signatures, salts.astype(np.uint32) | 1):
        np.multiply(shingles, multiplier, out=permuted)
        row[:] = np.minimum.reduceat(permuted, shingle_offsets[:-1])
    salted = mix(signatures + salts[:, None]).reshape(banding.bands, banding.rows, -1)
    return salted.sum(axis=1).view(np.int64).T
