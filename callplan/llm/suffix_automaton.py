"""A generalised suffix automaton (Blumer et al., 1987) over the words of multiple benchmark items."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

ROOT = 0


class BenchmarkItem(NamedTuple):
    """A benchmark item. A text matches it if it contains any ``window`` consecutive ``words``."""

    name: str
    words: Sequence[Hashable]
    window: int


class SuffixAutomaton:
    """Matches the word n-grams of benchmark items in time linear in the length of the input text.

    Each state represents the n-grams that share the same end positions in the items. These are suffixes
    of one another, and are longer than the n-grams of the state that its suffix link points to.
    """

    def __init__(self, items: Sequence[BenchmarkItem]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for item in items:
            state = ROOT
            for word in item.words:
                state = self._extend(state, word)

        # Output states, which match a full window: state -> window length -> item names.
        self._windows: dict[int, dict[int, set[str]]] = defaultdict(
            lambda: defaultdict(set)
        )
        for item in items:
            self._mark(item)

        # Precompute the nearest output state and the minimum window length along each state's suffix links.
        self._marked, self._shortest = [ROOT] * len(self._moves), [math.inf] * len(
            self._moves
        )
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            self._marked[state] = (
                state if state in self._windows else self._marked[self._link[state]]
            )
            self._shortest[state] = min(
                [self._shortest[self._link[state]], *self._windows.get(state, ())]
            )

    def occurrences(
        self, words: Iterable[Hashable]
    ) -> Iterator[tuple[int, int, set[str]]]:
        """Yield (start, end, item names) for every benchmark window found in ``words``."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        min_windows = self._shortest
        state, match_length = ROOT, 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(word, ROOT)
            match_length = match_length + 1 if state else 0
            if match_length >= min_windows[state]:
                output_state = self._marked[state]
                while output_state:
                    for window, names in self._windows[output_state].items():
                        if window <= match_length:
                            yield end - window, end, names
                    output_state = self._marked[suffix_links[output_state]]

    def _extend(self, last_state: int, word: Hashable) -> int:
        if word in self._moves[last_state]:
            return self._successor(last_state, word)
        new_state = self._add_state({}, ROOT, self._longest[last_state] + 1)
        state = last_state
        while state >= ROOT and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= ROOT:
            self._link[new_state] = self._successor(state, word)
        return new_state

    def _successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= ROOT and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _mark(self, item: BenchmarkItem) -> None:
        state = ROOT
        for end, word in enumerate(item.words, 1):
            state = self._moves[state][word]
            if end >= item.window:
                while self._longest[self._link[state]] >= item.window:
                    state = self._link[state]
                self._windows[state][item.window].add(item.name)
