"""An array-backed Aho-Corasick automaton for vectorized matching over many byte strings."""

from collections.abc import Iterator, Mapping

import numpy as np

from freshet.llm.arrays import sizes_to_offsets

NO_MATCH = -1


class AhoCorasickAutomaton:
    """Finds all `patterns` that end at each position of a text in a single pass.

    `longest[state]` is the id of the longest pattern ending at that state, and the output link
    `shorter[id]` points to the next shorter match. States are numbered breadth first, so the n-th
    edge leads to state n, and an edge bitmap with cumulative popcounts replaces a transition table.
    """

    def __init__(self, patterns: Mapping[bytes, int]):
        prefixes = {b""} | {
            text[: end + 1] for text in patterns for end in range(len(text))
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(sorted_prefixes)}

        self.longest = np.full(len(states), NO_MATCH)
        self.shorter = np.full(max(patterns.values(), default=0) + 1, NO_MATCH)
        self._failure = np.zeros(len(states), np.int64)
        edges = np.zeros(256 * len(states), bool)
        for state, prefix in enumerate(sorted_prefixes[1:], 1):
            edges[256 * states[prefix[:-1]] + prefix[-1]] = True
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            self._failure[state] = states[suffix]
            self.longest[state] = patterns.get(prefix, self.longest[states[suffix]])
            if prefix in patterns:
                self.shorter[patterns[prefix]] = self.longest[states[suffix]]
        self._edges = np.packbits(edges, bitorder="little").view(np.int64)
        self._edges_before = sizes_to_offsets(
            np.bitwise_count(self._edges.view(np.uint64))
        )

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each pair of state and input symbol."""
        word_idx = states << 2 | symbols >> 6
        prefix_bits = self._edges[word_idx] << 63 - (symbols & 63)
        has_edge = prefix_bits < 0
        next_states = has_edge * (
            self._edges_before[word_idx] + np.bitwise_count(prefix_bits.view(np.uint64))
        )
        failed = np.flatnonzero(~has_edge & (states > 0))
        if len(failed):
            next_states[failed] = self.step(
                self._failure[states[failed]], symbols[failed]
            )
        return next_states

    def walk(self, text: bytes) -> Iterator[int]:
        """Yield the state after each byte of a single text."""
        edges, edge_offsets, failure = map(
            memoryview, (self._edges, self._edges_before, self._failure)
        )
        state = 0
        for symbol in text:
            word_offset = symbol >> 6
            mask = 1 << (symbol & 63)
            while state and not edges[4 * state + word_offset] & mask:
                state = failure[state]
            word_idx = 4 * state + word_offset
            if edges[word_idx] & mask:
                state = (
                    edge_offsets[word_idx]
                    + (edges[word_idx] & 2 * mask - 1).bit_count()
                )
            yield state
