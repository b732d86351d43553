"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from arcloom.llm import arrays

# Clip scores to at most this far below the maximum, so that no message underflows to zero.
_MAX_GAP = 30


class LinearChainBatch:
    """Label probabilities for a batch of concatenated sequences.

    ``emissions`` has a score per position and label, and ``transitions`` one per ordered label
    pair. Each time step is vectorized across all sequences and both directions, so the number of
    array operations scales with the longest sequence rather than the total number of positions.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._emitted = _compute_potentials(
            emissions, emissions.max(axis=1, keepdims=True)
        )
        self._moved = _compute_potentials(transitions, transitions.max())

        # Pack by time step, longest sequence first, so the active sequences always form a prefix.
        lengths = np.diff(offsets)
        seq_ids = arrays.segment_ids(offsets)
        rank = np.argsort(np.argsort(-lengths, kind="stable"))[seq_ids]
        step = np.arange(len(seq_ids)) - offsets[seq_ids]
        step_offsets = arrays.lengths_to_offsets(np.bincount(step))
        fwd_idx = step_offsets[step] + rank
        bwd_idx = step_offsets[lengths[seq_ids] - 1 - step] + rank

        messages = np.empty((2, *emissions.shape), np.float32)
        messages[0][fwd_idx] = messages[1][bwd_idx] = self._emitted
        transition_potentials = np.stack([self._moved, self._moved.T])
        ones = np.ones((len(transitions), 1), np.float32)
        previous = None
        for start, end in pairwise(step_offsets.tolist()):
            current = messages[:, start:end]
            if previous is not None:
                current *= previous[:, : end - start] @ transition_potentials
            current /= current @ ones
            previous = current
        # Both messages include the position's own emission.
        self._forward = messages[0].take(fwd_idx, 0)
        self._backward = messages[1].take(bwd_idx, 0)
        self._follows = np.flatnonzero(step)

    def marginals(self) -> np.ndarray:
        """Return the marginal label probabilities at each position, given its whole sequence."""
        joint = self._forward / self._emitted * self._backward
        return joint / (joint @ np.ones((joint.shape[1], 1), np.float32))

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        forward = self._forward[self._follows - 1]
        backward = self._backward[self._follows]
        normalizers = ((forward @ self._moved) * backward).sum(axis=1, keepdims=True)
        return (forward / normalizers).T @ backward * self._moved


def _compute_potentials(scores: np.ndarray, max_score: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - max_score, -_MAX_GAP), dtype=np.float32)
