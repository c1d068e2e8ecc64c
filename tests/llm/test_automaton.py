"""Tests for the word-level automaton, checked against brute-force pattern matching."""

import pickle

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kitline.llm.automaton import GAP, Automaton


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=6), max_size=12),
    st.lists(st.sampled_from([GAP, 1, 1, 1, 2, 2, 3, 4]), min_size=100, max_size=200),
)
@example([], [1, 2])
@example([[1]], [])
@example([[1] * 70, [1] * 70, [1, 2], [1]], [1] * 191 + [2])
def test_finds_each_pattern_occurrence_exactly_once(patterns, sequence):
    lengths = np.array([len(pattern) for pattern in patterns], int)
    automaton = Automaton(
        np.array(sum(patterns, []), int), np.cumsum(lengths) - lengths, lengths
    )
    expected = {
        (start, start + len(pattern), state)
        for pattern, state in zip(patterns, automaton.final_states)
        for start in range(len(sequence))
        if sequence[start : start + len(pattern)] == pattern
    }
    matches = automaton.find(np.array(sequence, int))
    assert sorted(map(tuple, matches)) == sorted(expected)
    assert list(matches[:, 1]) == sorted(matches[:, 1])


def test_serialized_size_is_under_150_bytes_per_ten_word_window():
    symbols = np.random.default_rng(1).integers(1, 50_000, 20_009)
    automaton = Automaton(symbols, np.arange(20_000), np.full(20_000, 10))
    assert len(pickle.dumps(automaton)) < 150 * 20_000
    assert len(automaton.find(symbols)) == 20_000
