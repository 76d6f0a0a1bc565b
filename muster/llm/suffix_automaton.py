"""A generalized suffix automaton (Blumer et al., 1987) over sequences of word ids."""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

_NO_WINDOW = 2**31 - 1


class Pattern(NamedTuple):
    """A word sequence whose n-grams of length ``window`` are to be matched."""

    words: Sequence[int]
    window: int


class _Entries(NamedTuple):
    """Per-state sorted ``keys`` and their ``values`` in CSR layout, at offset ``first[state]``."""

    first: array
    keys: array
    values: array

    @classmethod
    def of(cls, triples: Iterable[tuple[int, int, int]], num_states: int) -> "_Entries":
        columns = np.fromiter(triples, (np.intc, 3)).T
        states, keys, values = columns[:, np.lexsort(columns[::-1])]
        offsets = states.searchsorted(np.arange(num_states + 1)).astype(np.intc)
        return cls(
            *(array("i", column.tobytes()) for column in (offsets, keys, values))
        )


class SuffixAutomaton:
    """Accepts every substring of every pattern. Stored in flat arrays, about 60 bytes per word."""

    def __init__(self, patterns: Sequence[Pattern]) -> None:
        graph = _Graph(pattern.words for pattern in patterns)
        self._link, self._depth = graph.link, graph.depth
        self._moves = _Entries.of(
            (
                (state, *edge)
                for state, edges in enumerate(graph.moves)
                for edge in edges.items()
            ),
            len(self),
        )
        # The (length, pattern index) of each window among the substrings a state represents.
        self._windows = _Entries.of(
            (
                (state, p.window, i)
                for i, p in enumerate(patterns)
                for state in graph.windows(p)
            ),
            len(self),
        )

        # Along each state's suffix link chain: the shortest window and the nearest state with one.
        offsets, lengths, _ = self._windows
        self._shortest, self._marked = (
            array("i", [n]) * len(self) for n in (_NO_WINDOW, 0)
        )
        for state in np.argsort(self._depth)[1:].tolist():
            link = self._link[state]
            has_window = offsets[state] < offsets[state + 1]
            min_length = lengths[offsets[state]] if has_window else _NO_WINDOW
            self._shortest[state] = min(min_length, self._shortest[link])
            self._marked[state] = state if has_window else self._marked[link]

    def __len__(self) -> int:
        return len(self._depth)

    def scan(self, words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """Yield the position, longest match length and state wherever a window ends in ``words``.

        Each word must occur in at least one pattern.
        """
        offsets, labels, targets = self._moves
        link = self._link
        depth = self._depth
        shortest = self._shortest
        state = length = 0
        for position, word in enumerate(words):
            while True:
                end = offsets[state + 1]
                edge = bisect_left(labels, word, offsets[state], end)
                if edge < end and labels[edge] == word:
                    break
                state = link[state]
                length = depth[state]
            state, length = targets[edge], length + 1
            if length >= shortest[state]:
                yield position, length, state

    def windows(self, match_length: int, state: int) -> Iterator[tuple[int, int, int]]:
        """Yield the length and `patterns` index range of each window that is a match's suffix."""
        offsets, lengths, _ = self._windows
        state = self._marked[state]
        while state:
            start, end = offsets[state], offsets[state + 1]
            while start < end and lengths[start] <= match_length:
                stop = bisect_right(lengths, lengths[start], start, end)
                yield lengths[start], start, stop
                start = stop
            state = self._marked[self._link[state]]

    def patterns(self, start: int, stop: int) -> Sequence[int]:
        """Return the indices of the patterns containing a window, given its range from `windows`."""
        return self._windows.values[start:stop]


class _Graph:
    """Builds the automaton incrementally, adding at most two states per word."""

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = array("i", [-1])
        self.depth = array("i", [0])
        for words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)

    def windows(self, pattern: Pattern) -> Iterator[int]:
        """Yield the state for each window of ``pattern``, which must already be in the graph."""
        state = 0
        for prefix_len, word in enumerate(pattern.words, 1):
            state = self.moves[state][word]
            while self.depth[self.link[state]] >= pattern.window:
                state = self.link[state]
            if prefix_len >= pattern.window:
                yield state

    def _extend(self, last: int, word: int) -> int:
        """Get or create the state for ``last``'s longest string followed by ``word``."""
        if word in self.moves[last]:
            return self._solid_target(last, word)
        new_state = self._add_state(self.depth[last] + 1, 0, {})
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._solid_target(last, word)
        return new_state

    def _solid_target(self, state: int, word: int) -> int:
        """Return the target of ``state`` on ``word``, cloning it if it also has longer strings."""
        target = self.moves[state][word]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add_state(
            self.depth[state] + 1, self.link[target], self.moves[target]
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(self, depth: int, link: int, edges: dict[int, int]) -> int:
        self.depth.append(depth)
        self.link.append(link)
        self.moves.append(dict(edges))
        return len(self.moves) - 1
