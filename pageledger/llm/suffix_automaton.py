"""A generalized suffix automaton for finding the longest matching phrase that ends at each word of a query."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Accepts every contiguous phrase of the input sequences, using at most two states per word (Blumer et al., 1985).

    Each state represents the phrases that share a set of end positions. Its suffix link points to the state of
    their longest suffix with a larger set of end positions.
    """

    def __init__(self, sequences: Iterable[Sequence[bytes]]):
        self._steps: list[dict[Hashable, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        prefixes, last = [], 0
        for sequence_id, words in enumerate(sequences):
            for end, word in enumerate(words, 1):
                last = self._extend(last, word)
                prefixes.append((last, sequence_id, end))
            # The sequence id is a separator that never equals a word, so matches cannot span sequences.
            last = self._extend(last, sequence_id)

        self._ends: dict[int, dict[int, list[int]]] = defaultdict(dict)
        for state, sequence_id, end in prefixes:
            for suffix in self.suffixes(state):
                self._ends[suffix].setdefault(sequence_id, []).append(end)

    def _add_state(
        self, transitions: dict[Hashable, int], link: int, length: int
    ) -> int:
        self._steps.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._steps) - 1

    def _extend(self, last: int, word: Hashable) -> int:
        new_state = self._add_state({}, 0, self._lengths[last] + 1)
        state = last
        while state >= 0 and word not in self._steps[state]:
            self._steps[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = target = self._steps[state][word]
            if self._lengths[target] > self._lengths[state] + 1:
                clone = self._add_state(
                    dict(self._steps[target]),
                    self._links[target],
                    self._lengths[state] + 1,
                )
                self._links[new_state] = self._links[target] = clone
                while state >= 0 and self._steps[state].get(word) == target:
                    self._steps[state][word] = clone
                    state = self._links[state]
        return new_state

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield ``state`` and its ancestors along the suffix links, excluding the root."""
        while state > 0:
            yield state
            state = self._links[state]

    def ends(self, state: int) -> dict[int, list[int]]:
        """Return the sorted, exclusive end positions of the state's phrases, keyed by sequence index."""
        return self._ends[state]

    def matching_statistics(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each word, skipping words with no match."""
        transitions = self._steps
        vocabulary = self._steps[0]
        state = 0
        length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = self._links[state]
                length = self._lengths[state]
            state = transitions[state][word]
            length = length + 1
            yield end, length, state
