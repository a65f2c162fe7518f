"""An Aho-Corasick automaton over integer symbols, such as word IDs.

The automaton is stored in flat arrays at about 20 bytes per state. With one state per word rather than per character,
it is small enough to send to every executor, even for millions of patterns.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from keyload.llm.arrays import ABSENT

ROOT_STATE = 0
SYMBOLS_PER_LANE = 96


class AhoCorasickAutomaton:
    """Matches the patterns ``symbols[start:start + length]``. Patterns must not contain the ``ABSENT`` symbol.

    States are numbered breadth-first, so the edges, encoded as ``source * width + symbol``, are sorted and each
    edge's index is its target state. ``finals`` holds the accepting state of each pattern.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._width = int(symbols.max(initial=0)) + 1
        self._edges = np.array([ABSENT])
        self._failure, self._output, self.depths = np.zeros((3, 1), np.int32)
        self.finals = np.full(len(starts), ROOT_STATE)
        for depth in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero(lengths >= depth)
            first_state = len(self._edges)
            edge_keys = (
                self.finals[active] * self._width + symbols[starts[active] + depth - 1]
            )
            edges, inverse = np.unique(edge_keys, return_inverse=True)
            self.finals[active] = first_state + inverse
            failure = self._advance(
                self._failure[edges // self._width], edges % self._width
            )
            output = self._output[failure]
            accepting = inverse[lengths[active] == depth]
            output[accepting] = first_state + accepting
            self._edges, self._failure = np.append(self._edges, edges), np.append(
                self._failure, failure
            )
            self._output = np.append(self._output, output)
            self.depths = np.append(self.depths, np.full(len(edges), depth, np.int32))

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one symbol, following failure links when there is no matching edge."""
        next_states = np.full(len(states), ROOT_STATE, np.int32)
        lanes = np.flatnonzero(symbols != ABSENT)
        states = states[lanes]
        while len(lanes):
            edge_keys = states.astype(np.int64) * self._width + symbols[lanes]
            edge_indices = np.searchsorted(self._edges, edge_keys, side="right") - 1
            found = self._edges[edge_indices] == edge_keys
            next_states[lanes[found]] = edge_indices[found]
            retry = ~found & (states != ROOT_STATE)
            lanes = lanes[retry]
            states = self._failure[states[retry]]
        return next_states

    def scan(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the last symbol and the accepting state of every match.

        The input is split into lanes that advance in lockstep. A state depends on no more symbols than the longest
        pattern has, so overlapping the lanes by that length puts each in the correct state at the start of its segment.
        """
        overlap = int(self.depths[-1])
        padded = np.pad(symbols, (overlap, SYMBOLS_PER_LANE), constant_values=ABSENT)
        lanes = sliding_window_view(padded, overlap + SYMBOLS_PER_LANE)[
            ::SYMBOLS_PER_LANE
        ]
        state_history = [np.full(len(lanes), ROOT_STATE)]
        for column in np.ascontiguousarray(lanes.T):
            state_history.append(self._advance(state_history[-1], column))
        matched = self._output[np.stack(state_history[overlap + 1 :], axis=1).ravel()]
        positions = [np.flatnonzero(matched)]
        final_states = [matched[matched != ROOT_STATE]]
        while len(positions[-1]):
            suffix_states = self._output[self._failure[final_states[-1]]]
            positions.append(positions[-1][suffix_states != ROOT_STATE])
            final_states.append(suffix_states[suffix_states != ROOT_STATE])
        return np.concatenate(positions), np.concatenate(final_states)
