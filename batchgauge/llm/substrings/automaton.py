"""Word-level suffix automaton (Blumer et al., 1985) over a collection of passages."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

import numpy as np

_ROOT, _NO_STATE = 0, -1

# Sentinel appended to each passage so that matches cannot cross passage boundaries.
_BOUNDARY = None


class SuffixAutomaton:
    """Accepts any contiguous word sequence within a passage. Passages are given as `(doc_id, words)` pairs."""

    def __init__(self, passages: Iterable[tuple[int, Iterable[Hashable]]]) -> None:
        self._edges: list[dict[Hashable, int]] = [{}]
        self._links = [_NO_STATE]
        self._longest = [0]
        self._documents = [0]
        last_state = _ROOT
        for doc_id, words in passages:
            for word in (*words, _BOUNDARY):
                last_state = self._extend(last_state, word, doc_id)

    def matching_statistics(
        self, words: Iterable[Hashable]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match ending at each word and the id of the first document containing it."""
        edges = self._edges
        links = self._links
        max_lengths = self._longest
        doc_ids = self._documents
        state = _ROOT
        length = 0
        match_lengths = []
        source_ids = []
        for word in words:
            while (next_state := edges[state].get(word)) is None and state != _ROOT:
                state = links[state]
                length = max_lengths[state]
            if next_state is not None:
                state, length = next_state, length + 1
            match_lengths.append(length)
            source_ids.append(doc_ids[state])
        return np.array(match_lengths, np.int64), np.array(source_ids, np.int64)

    def _extend(self, last_state: int, word: Hashable, doc_id: int) -> int:
        edges = self._edges
        links = self._links
        max_lengths = self._longest
        new_state = self._new_state({}, _ROOT, max_lengths[last_state] + 1, doc_id)
        state = last_state
        while (
            state != _NO_STATE
            and (target := edges[state].setdefault(word, new_state)) == new_state
        ):
            state = links[state]
        if state == _NO_STATE:
            return new_state
        if max_lengths[target] == max_lengths[state] + 1:
            links[new_state] = target
            return new_state
        clone = self._new_state(
            dict(edges[target]),
            links[target],
            max_lengths[state] + 1,
            self._documents[target],
        )
        links[target] = links[new_state] = clone
        while state != _NO_STATE and edges[state][word] == target:
            edges[state][word] = clone
            state = links[state]
        return new_state

    def _new_state(
        self, edges: dict[Hashable, int], suffix_link: int, max_length: int, doc_id: int
    ) -> int:
        self._edges.append(edges)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        self._documents.append(doc_id)
        return len(self._edges) - 1
