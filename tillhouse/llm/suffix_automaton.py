"""A word-level suffix automaton that recognizes every contiguous word sequence in its reference passages."""

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """A suffix automaton built incrementally in linear time. Words are compared by value, not by hash."""

    def __init__(self):
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._last = 0

    def add(self, words: Iterable[Hashable]) -> list[int]:
        """Add a passage and return, for each word, the length of the longest previously seen sequence ending there."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        last = self._last
        match_lengths = []
        # End the passage with a unique sentinel so that matches cannot cross passage boundaries.
        for word in (*words, (len(transitions),)):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = target = transitions[state][word]
                if lengths[target] > lengths[state] + 1:
                    clone = len(transitions)
                    transitions.append(transitions[target].copy())
                    links.append(links[target])
                    lengths.append(lengths[state] + 1)
                    links[target] = links[last] = clone
                    while state >= 0 and transitions[state][word] == target:
                        transitions[state][word] = clone
                        state = links[state]
            match_lengths.append(lengths[links[last]])
        self._last = last
        return match_lengths[:-1]

    def matching_statistics(self, words: Iterable[Hashable]) -> list[int]:
        """Return, for each word, the length of the longest sequence ending there that occurs in a reference passage."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        match_lengths, state, length = [], 0, 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            match_lengths.append(length)
        return match_lengths
