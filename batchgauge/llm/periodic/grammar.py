"""Recompression (Jeż, 2015): a run-length grammar that parses equal substrings identically, except at their boundaries.

Block compression replaces each run of a single symbol. Pair compression partitions the symbols into left and right
sets, and replaces each adjacent left-right pair. The two alternate until one symbol remains. Each round shrinks the
string by a quarter on average, so the total work is linear and the grammar's height is logarithmic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class _DirectionalView(NamedTuple):
    """Lookup arrays for traversing the parse tree in one direction.

    Attributes:
        step: 1 for forward traversal, -1 for backward.
        tops: For each position, the highest symbol whose expansion starts there in this direction.
        copies: For each position, the number of consecutive copies of that symbol remaining within its parent.
    """

    step: int
    tops: np.ndarray
    copies: np.ndarray


class RunLengthGrammar:
    """Answers exact, batched longest common extension (LCE) queries on a string of non-negative integers.

    The first and last values must be unique sentinels, so that no extension goes out of bounds. Each rule is either
    a pair of distinct symbols or a power of one symbol.
    """

    def __init__(self, token_ids: np.ndarray) -> None:
        self._symbols = token_ids
        self._bounds = np.arange(len(token_ids) + 1)
        self._forwards, self._backwards = (
            _DirectionalView(step, token_ids.copy(), np.ones_like(token_ids))
            for step in (1, -1)
        )
        self.size = int(token_ids.max()) + 1
        terminals = np.arange(self.size)
        rules = [
            (terminals, terminals, np.ones_like(terminals), np.ones_like(terminals))
        ]
        rng = np.random.default_rng(0)
        while len(self._symbols) > 1:
            rules += self._compress(self._symbols[1:] == self._symbols[:-1])
            multiplier, offset = rng.integers(-(2**63), 2**63, size=2)
            is_left = self._symbols * (multiplier | 1) + offset < 0
            rules += self._compress(is_left[:-1] & ~is_left[1:])
        self._first_child, self._last_child, self._exponents, self._lengths = map(
            np.concatenate, zip(*rules)
        )

    def common_prefix(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix starting at each pair of distinct positions."""
        return self._extend(
            np.stack([first, second]), self._forwards, self._first_child
        )

    def common_suffix(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix ending just before each pair of distinct positions."""
        return self._extend(
            np.stack([first, second]) - 1, self._backwards, self._last_child
        )

    def _compress(self, merge_with_next: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Replace each merged group with a new symbol, shared by identical groups. Return the new rules, if any."""
        if not merge_with_next.any():
            return []
        symbols, bounds = self._symbols, self._bounds
        edges = np.flatnonzero(np.concatenate([[True], ~merge_with_next, [True]]))
        groups = np.flatnonzero(np.diff(edges) > 1)
        starts, ends = edges[groups], edges[groups + 1]
        first_symbols = symbols[starts]
        last_symbols = symbols[ends - 1]
        sizes = ends - starts
        rule_keys, rule_indices = np.unique(
            first_symbols << 32
            | np.where(first_symbols == last_symbols, sizes, last_symbols),
            return_inverse=True,
        )
        new_symbols = self.size + rule_indices
        representatives = np.empty_like(rule_keys)
        representatives[rule_indices] = np.arange(len(rule_indices))

        inner_edges = np.flatnonzero(merge_with_next) + 1
        self._forwards.copies[bounds[inner_edges]] = (
            np.repeat(ends, sizes - 1) - inner_edges
        )
        self._backwards.copies[bounds[inner_edges] - 1] = inner_edges - np.repeat(
            starts, sizes - 1
        )
        self._forwards.tops[bounds[starts]] = self._backwards.tops[bounds[ends] - 1] = (
            new_symbols
        )
        self._symbols, self._bounds, self.size = (
            symbols[edges[:-1]],
            bounds[edges],
            self.size + len(rule_keys),
        )
        self._symbols[groups] = new_symbols
        rules = (
            first_symbols,
            last_symbols,
            np.where(first_symbols == last_symbols, sizes, 1),
            bounds[ends] - bounds[starts],
        )
        return [tuple(field[representatives] for field in rules)]

    def _extend(
        self, positions: np.ndarray, direction: _DirectionalView, children: np.ndarray
    ) -> np.ndarray:
        """Compute match lengths: skip equal symbols, otherwise expand the longer one, until two terminals differ."""
        match_lengths, queries = np.zeros(positions.shape[1], np.int64), np.arange(
            positions.shape[1]
        )
        symbols, copies = direction.tops[positions], direction.copies[positions]
        while len(queries):
            lengths = self._lengths[symbols]
            is_equal = symbols[0] == symbols[1]
            max_lengths = np.maximum(*lengths)
            skipped = is_equal * max_lengths * np.minimum(*copies)
            match_lengths[queries] += skipped
            positions = positions + direction.step * skipped
            should_expand = lengths == max_lengths
            copies = np.where(
                is_equal,
                direction.copies[positions],
                np.where(should_expand, self._exponents[symbols], copies),
            )
            symbols = np.where(
                is_equal,
                direction.tops[positions],
                np.where(should_expand, children[symbols], symbols),
            )
            active = np.flatnonzero(is_equal | (max_lengths > 1))
            queries, positions, symbols, copies = (
                values.take(active, axis=-1)
                for values in (queries, positions, symbols, copies)
            )
        return match_lengths
