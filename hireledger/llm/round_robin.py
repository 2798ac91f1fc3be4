"""Deficit round-robin (Shreedhar and Varghese 1996) over token queues, with random access to the schedule.

In each round, every queue is credited a quantum (its share of one window) and emits as many whole packets as its
credit covers. The remainder is its deficit, which carries over to the next round. Quanta change only when a queue
is exhausted and its share is redistributed. Credit grows linearly between those events, so a small lookup table
gives every queue's deficit after any round, and partitions can be scheduled independently.

A share can be split among any number of queues in proportion to their sizes. Each has its own quantum and
deficit, but they are exhausted at the same time, so the table does not grow with the number of queues.
"""

from collections.abc import Sequence

import numpy as np

from hireledger.llm.arrays import lengths_to_offsets

# Credit is stored in fixed-point fractions of a token, so rounding is identical across tasks.
_UNIT = 2**14


class DeficitRoundRobin:
    """Schedule for shares with token counts `sizes` and positive `weights`. Rounds are numbered from 1."""

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], window: int, packet: int
    ):
        self.window, self.packet = window, packet
        self._sizes = np.array(sizes, np.int64)
        phase_starts, credits, quanta = [], [], []
        phase_start = 0
        credit = np.zeros_like(self._sizes)
        required_credit = self._sizes * _UNIT
        while (is_active := credit < required_credit).any():
            normalized_weights = np.where(is_active, weights, 0) / np.sum(
                weights, where=is_active
            )
            quantum = np.maximum(
                np.rint(normalized_weights * window * _UNIT).astype(np.int64), is_active
            )
            phase_starts.append(phase_start)
            credits.append(credit)
            quanta.append(quantum)
            num_rounds = _ceil_div(
                required_credit[is_active] - credit[is_active], quantum[is_active]
            ).min()
            phase_start = phase_start + num_rounds
            credit = credit + num_rounds * quantum
        self._starts = np.array(phase_starts)
        self._credits = np.array(credits).T
        self._quanta = np.array(quanta).T

    def round_of(
        self,
        share_idx: int,
        token_offsets: np.ndarray,
        queue_size: np.ndarray | int,
        jitter: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """Return the rounds in which the queues of one share emit the tokens at `token_offsets`.

        `jitter` is the fraction of a packet (below 1) by which a queue may run ahead of its credit.
        """
        packet_starts = token_offsets // self.packet * self.packet
        queue_credit = packet_starts + np.minimum(
            self.packet, queue_size - packet_starts
        ) * (1 - jitter)
        required_credit = np.ceil(
            queue_credit * (self._sizes[share_idx] / queue_size) * _UNIT
        ).astype(np.int64)
        required_credit = required_credit.clip(1, self._sizes[share_idx] * _UNIT)
        phase = np.searchsorted(self._credits[share_idx], required_credit) - 1
        return self._starts[phase] + _ceil_div(
            required_credit - self._credits[share_idx][phase],
            self._quanta[share_idx][phase],
        )


def compute_turn_offsets(rounds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each turn's token offset when turns, given in queue order, are emitted in round order."""
    sort_idx = np.argsort(rounds, kind="stable")
    offsets = np.empty(len(rounds), np.int64)
    offsets[sort_idx] = lengths_to_offsets(lengths[sort_idx])[:-1]
    return offsets


def _ceil_div(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return -(-dividend // divisor)
