"""A generalized suffix automaton: the smallest automaton that accepts every substring of several token sequences."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


class SuffixAutomaton:
    """A suffix automaton over tokens 1 to `alphabet`. Token 0 is the unknown token, and state 0 is the root.

    It is built online (Blumer et al., 1985) with a unique separator after each sequence, so matches
    never cross sequence boundaries. It has at most two states per token.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], alphabet: int):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        last = 0
        for sequence_id, sequence in enumerate(sequences, 1):
            for token in (*sequence, -sequence_id):
                last = self._extend(last, token)
        self._width = alphabet + 1
        self._from_start = np.array(
            [self._moves[0].get(token, 0) for token in range(self._width)]
        )
        self._pairs = [
            first * self._width + second
            for seq in sequences
            for first, second in zip(seq, seq[1:])
        ]

    def __len__(self) -> int:
        return len(self._moves)

    def state_of(self, substring: Sequence[int]) -> int:
        """Return the state reached by `substring`, which must occur in one of the sequences."""
        state = 0
        for token in substring:
            state = self._moves[state][token]
        return state

    def suffix_states(self, state: int) -> Iterator[int]:
        """Yield `state` and each state along its suffix links, excluding the root."""
        while state > 0:
            yield state
            state = self._links[state]

    def matching_statistics(
        self, tokens: np.ndarray, continuations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest match ending at each token of a stream.

        `continuations` holds the positions of tokens in the same text as their predecessor. The automaton
        is only stepped where that bigram occurs in some sequence; elsewhere it would fall back to the root.
        """
        states = self._from_start[tokens]
        lengths = (states > 0).astype(np.int64)
        positions = continuations[
            np.isin(
                tokens[continuations - 1] * self._width + tokens[continuations],
                self._pairs,
            )
        ]
        transitions = self._moves
        links = self._links
        max_lengths = self._longest
        match_states, match_lengths = [], []
        prev_pos = state = length = -1
        for pos, token, restart in zip(
            positions.tolist(),
            tokens[positions].tolist(),
            states[positions - 1].tolist(),
        ):
            if pos != prev_pos + 1:
                state, length = restart, 1
            while token not in transitions[state]:
                state = links[state]
                length = max_lengths[state]
            prev_pos = pos
            state = transitions[state][token]
            length = length + 1
            match_states.append(state)
            match_lengths.append(length)
        states[positions], lengths[positions] = match_states, match_lengths
        return lengths, states

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, state: int, token: int) -> int:
        transitions = self._moves
        links = self._links
        max_lengths = self._longest
        new_state = self._add_state({}, 0, max_lengths[state] + 1)
        while state >= 0 and token not in transitions[state]:
            transitions[state][token] = new_state
            state = links[state]
        if state < 0:
            return new_state
        target = links[new_state] = transitions[state][token]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = self._add_state(
                dict(transitions[target]), links[target], max_lengths[state] + 1
            )
            links[target] = links[new_state] = clone
            while state >= 0 and transitions[state][token] == target:
                transitions[state][token] = clone
                state = links[state]
        return new_state
