"""A word-level Aho-Corasick automaton (Aho and Corasick, 1975) stored in flat arrays.

Each state takes 13 bytes, with one state per pattern word rather than per character. This lets a task hold the n-grams
of a benchmark about twenty times larger than a pointer-based trie would allow.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# Sentinel symbol that never occurs in a pattern.
GAP = 0

_SYMBOL_BITS = 32
_SYMBOLS_PER_LANE = 48


class Automaton:
    """Finds all occurrences of the patterns ``symbols[start : start + length]``.

    States are numbered breadth-first from the root, 0. This keeps the edges sorted, with edge n leading to state n.

    Attributes:
        final_states: The final state of each pattern. Identical patterns share a state.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.final_states = states = np.zeros(len(starts), np.int64)
        levels = [np.array([-1])]
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            edges, edge_indices = np.unique(
                _encode_edges(states[active], symbols[starts[active] + depth]),
                return_inverse=True,
            )
            states[active] = sum(map(len, levels)) + edge_indices
            levels.append(edges)
        self._edges = np.concatenate(levels)
        self._level_ends = np.cumsum([len(level) for level in levels])

        # Failure links point to the longest proper suffix in the trie. A state matches if any suffix is a pattern.
        self._fallback = np.zeros(len(self._edges), np.int32)
        self._reports = np.zeros(len(self._edges), bool)
        self._reports[states] = True
        self._finals = np.unique(states)
        for level in (slice(*bounds) for bounds in pairwise(self._level_ends[1:])):
            parents, last_symbols = np.divmod(self._edges[level], 1 << _SYMBOL_BITS)
            self._fallback[level] = self._step(self._fallback[parents], last_symbols)
            self._reports[level] |= self._reports[self._fallback[level]]

    def find(self, symbols: np.ndarray) -> np.ndarray:
        """Return one ``(start, end, final_state)`` row per match, sorted by end position."""
        ends, states = np.hstack(
            [np.empty((2, 0), np.int64), *self._outputs(self._run(symbols))]
        )
        lengths = np.searchsorted(self._level_ends, states, side="right")
        return np.column_stack([ends - lengths, ends, states])[np.argsort(ends)]

    def _run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol.

        The sequence is split into lanes for vectorised processing. A state's history is bounded by the longest pattern,
        so overlapping the lanes by that length gives the same states as a sequential scan.
        """
        overlap = len(self._level_ends) - 1
        num_lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
        padded = np.pad(symbols, (overlap, _SYMBOLS_PER_LANE), constant_values=GAP)
        visited = [np.zeros(num_lanes, np.int32)]
        for offset in range(overlap + _SYMBOLS_PER_LANE):
            visited.append(
                self._step(visited[-1], padded[offset::_SYMBOLS_PER_LANE][:num_lanes])
            )
        return np.column_stack(visited[-_SYMBOLS_PER_LANE:]).ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state on its symbol, following failure links until an edge matches or the root has none."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(symbols != GAP)
        states = states[pending]
        while len(pending):
            targets, has_edge = search(
                self._edges, _encode_edges(states, symbols[pending])
            )
            next_states[pending] = targets * has_edge
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self._fallback[states[needs_fallback]]
        return next_states

    def _outputs(self, states: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the end positions and final states of the patterns that are suffixes of the visited ``states``."""
        ends = np.arange(1, len(states) + 1)
        while (has_match := self._reports[states]).any():
            ends, states = ends[has_match], states[has_match]
            _, is_final = search(self._finals, states)
            yield np.stack([ends[is_final], states[is_final]])
            states = self._fallback[states]


def search(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in a non-empty sorted array, and whether the value is present."""
    indices = sorted_array.searchsorted(values)
    return indices, sorted_array.take(indices, mode="clip") == values


def _encode_edges(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << _SYMBOL_BITS | symbols
