"""Batched Viterbi decoding with a constant penalty for switching states."""

from __future__ import annotations

import numpy as np

from bursar.llm.arrays import lengths_to_offsets, concat_ranges


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and state of each span on the paths that maximize total score minus penalties.

    `scores` has one row per item and one column per state; `offsets` delimits the sequences.
    Ties favor staying in the current state, then the lowest state index.
    """
    best = _forward_pass(scores, np.diff(offsets), penalty)
    non_empty = np.flatnonzero(np.diff(offsets))
    first = offsets[non_empty]
    last = offsets[non_empty + 1] - 1

    is_span_start = np.ones(best.shape, bool)
    is_span_start[1:] = best[:-1] < best[:-1].max(axis=1, keepdims=True) - penalty
    is_span_start[first] = True
    span_starts = np.maximum.accumulate(
        is_span_start * np.arange(len(best), dtype=np.int32)[:, None], axis=0
    )

    states = np.full(len(best), -1)
    while len(last):
        state = best[last].argmax(axis=1)
        start = span_starts[last, state]
        states[start] = state
        unfinished = start > first
        first = first[unfinished]
        last = start[unfinished] - 1
    starts = np.flatnonzero(states >= 0)
    return starts, states[starts]


def _forward_pass(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute the score of the best path ending at each item in each state.

    Items are packed in time-major order, longest sequence first, so each time step is a contiguous slice.
    """
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = concat_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = step_offsets[steps] + np.repeat(ranks, lengths)
    best = np.empty(scores.shape)
    best[packed_indices] = scores
    offsets = step_offsets.tolist()
    for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:]):
        prev_scores = best[prev_start : prev_start + end - start]
        best[start:end] += np.maximum(
            prev_scores, prev_scores.max(axis=1, keepdims=True) - penalty
        )
    return best[packed_indices]
