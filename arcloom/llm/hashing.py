"""Rolling 64-bit hashes and winnowing over flat arrays.

These hashes are only used to select features, buckets and candidates. Equality of texts or
passages is always verified against their content.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from arcloom.llm.arrays import changes, segment_ids_at

# The increment and the two multipliers of the SplitMix64 generator.
BASE = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values using seeded SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * int(BASE) % 2**64)
    for shift, multiplier in ((30, _FIRST_MULTIPLIER), (27, _SECOND_MULTIPLIER)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


@lru_cache(maxsize=1)
def _power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    return np.cumprod(np.full(1 << bits, BASE)), np.cumprod(np.full(1 << bits, inverse))


class RollingHash:
    """Computes polynomial hashes of arbitrary array slices from a single prefix sum."""

    def __init__(self, values: np.ndarray) -> None:
        powers, self._inverses = _power_tables(max(20, len(values).bit_length()))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``[start, end)`` slice."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def grams(self, length: int) -> np.ndarray:
        """Return the hashes of all k-grams of the given length, in order."""
        shifted = self._sums[length:] - self._sums[:-length]
        return shifted * self._inverses[: len(shifted)]


class Runs(NamedTuple):
    """Runs of ``count`` consecutive windows, starting at ``first``, that selected the same k-gram."""

    owner: np.ndarray
    first: np.ndarray
    count: np.ndarray
    gram_at: np.ndarray
    fingerprint: np.ndarray

    def take(self, selection: np.ndarray) -> Runs:
        """Return the runs selected by a boolean mask or index array."""
        return Runs(*(column[selection] for column in self))


def winnow(values: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> Runs:
    """Select the minimum-hash k-gram in each ``window`` of each item, taking the leftmost on ties.

    Selection depends only on the window's content, so identical windows select the same k-gram at
    the same offset. Adjacent windows usually share a minimum, giving about
    ``2 / (window - gram + 2)`` runs per value. See Schleimer, Wilkerson and Aiken, "Winnowing"
    (2003). ``values`` must be well mixed.
    """
    hashes = RollingHash(values).grams(gram)
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered, grams_per_window = 1, window - gram + 1
    while covered < grams_per_window:
        stride = min(covered, grams_per_window - covered)
        minima = np.minimum(minima[:-stride], minima[stride:])
        covered += stride

    is_run_start = changes(minima)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    segment_ids = segment_ids_at(offsets, starts)
    lengths = np.minimum(
        np.diff(starts, append=len(minima)),
        offsets[segment_ids + 1] - window + 1 - starts,
    )
    gram_indices = (minima[starts] & _LOW_32_MASK).astype(np.int64)
    return Runs(
        segment_ids,
        starts,
        lengths,
        gram_indices,
        mix(hashes[gram_indices]).view(np.int64),
    ).take(lengths > 0)
