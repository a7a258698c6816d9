"""Deficit round-robin over token queues, in a closed form that any task can evaluate at any window.

Each round fills one window, visiting the queues in a fixed order. A queue's deficit grows by its
quantum: its weighted share of the remaining capacity, split between itself and the queues after it.
It then emits as many whole tokens as its deficit covers and carries the fraction over to the next
window. The last queue gets all remaining capacity, so every window but the final one is full.

Quanta are additive, so a queue's cumulative output after any number of windows is the integer part of
one product, and its deficit is the fractional part. A task can therefore start from the exact deficits
left by all earlier windows, without waiting for the tasks that fill them.

Queues that are exhausted at the same time can share one slot in the round. A binary tree of nested
rounds then divides that slot's capacity, so every queue still has its own deficit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Shares and deficits are fixed-point numbers with this many fractional bits.
SHARE_BITS = 31


class DeficitRoundRobin:
    """A schedule for queues with the given token counts and weights.

    Queues are visited in the `order` in which they are exhausted, and the methods index them that way.
    Capacity freed by an empty queue is therefore redistributed to the others by weight. Queues without a
    positive weight wait until the rest are empty.
    """

    def __init__(
        self, token_counts: Sequence[int], weights: Sequence[float], window: int
    ):
        clamped_weights = [max(weight, 0) for weight in weights]

        def time_to_exhaustion(queue: int) -> float:
            return (
                token_counts[queue] / clamped_weights[queue]
                if clamped_weights[queue]
                else math.inf
            )

        self.order = sorted(
            (queue for queue, length in enumerate(token_counts) if length),
            key=time_to_exhaustion,
        )
        self.lengths = [token_counts[queue] for queue in self.order]
        self.window = window
        self.shares = []
        remaining_weight = remaining_tokens = 0
        for queue in reversed(self.order):
            remaining_weight = remaining_weight + clamped_weights[queue]
            remaining_tokens = remaining_tokens + token_counts[queue]
            share = (
                clamped_weights[queue] / remaining_weight
                if remaining_weight
                else token_counts[queue] / remaining_tokens
            )
            self.shares.insert(0, round(share * 2**SHARE_BITS))
        self._total = remaining_tokens

    def turns(
        self, queues: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each (queue, window) pair's token range [start, end) in the queue and its offset in the window."""
        starts, ends, offsets = np.zeros((3, len(queues)), np.int64)
        for queue, (emitted_before, emitted_after) in enumerate(
            zip(self._given(windows), self._given(windows + 1))
        ):
            np.copyto(starts, emitted_before, where=queues == queue)
            np.copyto(ends, emitted_after, where=queues == queue)
            offsets += (emitted_after - emitted_before) * (queues > queue)
        return starts, ends, offsets

    def window_of(self, queues: np.ndarray, queue_offsets: np.ndarray) -> np.ndarray:
        """Find the window containing the token at each queue offset, using binary search."""
        windows = np.zeros(len(queues), np.int64)
        for bit in reversed(range((self._total // self.window).bit_length())):
            candidates = windows + (1 << bit)
            for queue, emitted in enumerate(self._given(candidates)):
                np.copyto(
                    windows,
                    candidates,
                    where=(queues == queue) & (emitted <= queue_offsets),
                )
        return windows

    def _given(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each queue in order, the cumulative number of tokens emitted before each of `windows`."""
        capacity = np.minimum(windows * self.window, self._total)
        later_queue_tokens = self._total
        for length, share in zip(self.lengths, self.shares):
            later_queue_tokens -= length
            # Multiply the high and low parts separately to avoid 64-bit overflow. The bits shifted out are the deficit.
            quota = (capacity >> SHARE_BITS) * share + (
                (capacity & (2**SHARE_BITS - 1)) * share >> SHARE_BITS
            )
            emitted = np.minimum(
                np.maximum(quota, capacity - later_queue_tokens), length
            )
            yield emitted
            capacity = capacity - emitted


@dataclass(frozen=True)
class Routes:
    """Routes to a set of queues: a top-level slot (`turn`) in `schedule`, followed by a binary tree path.

    `own`, `both` and `second` have one row per level and one column per queue. They hold the token count of
    the queue's subtree, that of its parent, and 1 if the subtree is visited second. Subtrees are weighted by
    token count. This is all a task needs to schedule a queue, regardless of how many other queues exist.
    """

    schedule: DeficitRoundRobin
    turn: np.ndarray
    own: np.ndarray
    both: np.ndarray
    second: np.ndarray

    def turns(
        self, queues: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each (queue, window) pair's token range [start, end) in the queue and its offset in the window."""
        starts, ends, offsets = self.schedule.turns(self.turn[queues], windows)
        for level in range(len(self.own)):
            subtree_tokens, parent_tokens, is_second = self._halves(level, queues)
            capacity = ends - starts
            # The first subtree's token count is rounded down, so the second's is rounded up.
            starts, ends = (
                _mul_add_div(
                    emitted,
                    subtree_tokens,
                    is_second * (parent_tokens - 1),
                    parent_tokens,
                )
                for emitted in (starts, ends)
            )
            offsets += is_second * (capacity - (ends - starts))
        return starts, ends, offsets

    def window_of(self, queues: np.ndarray, queue_offsets: np.ndarray) -> np.ndarray:
        """Find the window containing the token at each queue offset."""
        for level in reversed(range(len(self.own))):
            subtree_tokens, parent_tokens, is_second = self._halves(level, queues)
            queue_offsets = _mul_add_div(
                queue_offsets,
                parent_tokens,
                (1 - is_second) * (parent_tokens - 1),
                subtree_tokens,
            )
        return self.schedule.window_of(self.turn[queues], queue_offsets)

    def _halves(
        self, level: int, queues: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            self.own[level, queues],
            self.both[level, queues],
            self.second[level, queues],
        )


def _mul_add_div(
    values: np.ndarray, factor: np.ndarray, addend: np.ndarray, divisor: np.ndarray
) -> np.ndarray:
    """Compute (values * factor + addend) // divisor exactly, even when the product overflows 64 bits."""
    estimate = (values * (factor / divisor)).astype(np.int64)
    # The products may wrap around, but their difference is small enough to remain exact.
    return estimate + (values * factor + addend - estimate * divisor) // divisor
