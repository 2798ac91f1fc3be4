"""Batched inference for a linear-chain conditional random field (Lafferty et al. 2001)."""

from collections.abc import Callable

import numpy as np

from hireledger.llm.arrays import lengths_to_offsets, expand_run_lengths

_ROUNDING_ERROR = 1e-12

_Indexer = np.ndarray | slice


class Posterior:
    """Forward-backward posterior over concatenated sequences with the given `lengths`.

    `emissions` holds the label scores for each position, and `transitions` the scores for consecutive label pairs.
    Long sequences are split into segments of `segment_length` and processed as a batch. Messages are then
    propagated across segment boundaries until they converge, so `segment_length` affects speed but not the result.
    """

    def __init__(
        self,
        emissions: np.ndarray,
        lengths: np.ndarray,
        transitions: np.ndarray,
        segment_length: int = 256,
    ):
        self._moves = np.exp(transitions - transitions.max())
        positions = expand_run_lengths(lengths)[1]
        self._follows = np.append(positions > 0, False)
        timesteps = positions % segment_length
        segment_ids = np.cumsum(timesteps == 0) - 1

        # Pack in time-major order, longest segment first, so each timestep is one contiguous slice across segments.
        timestep_offsets = lengths_to_offsets(np.bincount(timesteps))
        self._place = (
            timestep_offsets[timesteps]
            + np.argsort(np.argsort(-np.bincount(segment_ids)))[segment_ids]
        )
        self._fit = np.empty(emissions.shape)
        self._fit[self._place] = np.exp(
            emissions - np.maximum.reduce(list(emissions.T))[:, None]
        )
        bounds = timestep_offsets.tolist()
        timestep_pairs = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(
                bounds, bounds[1:], bounds[2:], strict=False
            )
        ]

        self._forward = self._fit.copy()
        self._backward = np.ones(emissions.shape)
        for prev_slice, next_slice in timestep_pairs:
            self._forward[next_slice] = self._passed_on(prev_slice, next_slice)
        for prev_slice, next_slice in reversed(timestep_pairs):
            self._backward[prev_slice] = self._passed_back(next_slice, prev_slice)

        segment_boundaries = np.flatnonzero((timesteps == 0) & (positions > 0))
        self._carry(self._forward, self._passed_on, segment_boundaries - 1, 1)
        self._carry(self._backward, self._passed_back, segment_boundaries, -1)

    def marginals(self) -> np.ndarray:
        """Return the marginal label probabilities at each position, conditioned on its full sequence."""
        return _normalise_rows(self._forward * self._backward).take(self._place, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        next_indices = np.flatnonzero(self._follows)
        alpha = self._forward[self._place[next_indices - 1]]
        weighted_beta = (self._fit * self._backward)[self._place[next_indices]]
        normalisers = ((alpha @ self._moves) * weighted_beta).sum(axis=1, keepdims=True)
        return (alpha / normalisers).T @ weighted_beta * self._moves

    def _passed_on(self, sources: _Indexer, targets: _Indexer) -> np.ndarray:
        return self._fit[targets] * (
            _normalise_rows(self._forward[sources]) @ self._moves
        )

    def _passed_back(self, sources: _Indexer, _: _Indexer) -> np.ndarray:
        return (
            _normalise_rows(self._fit[sources] * self._backward[sources])
            @ self._moves.T
        )

    def _carry(
        self,
        messages: np.ndarray,
        message_fn: Callable,
        indices: np.ndarray,
        direction: int,
    ) -> None:
        """Propagate messages in place from `indices` until they converge or reach the end of the sequence."""
        while len(indices):
            targets = self._place[indices + direction]
            new = _normalise_rows(message_fn(self._place[indices], targets))
            old = _normalise_rows(messages[targets])
            messages[targets] = new
            indices = (
                indices[(np.abs(new - old) > _ROUNDING_ERROR * new).any(axis=1)]
                + direction
            )
            indices = indices[self._follows[indices + (direction > 0)]]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1)))
