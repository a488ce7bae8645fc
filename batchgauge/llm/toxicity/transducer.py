"""Weighted finite-state transducers that emit one output symbol per input symbol.

A path's weight is the product of its arc weights, and the weights of alternative paths are summed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Hashable, Iterable, Sequence
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np

# Wildcard label. As input, matches any symbol with no explicit arc from the state. As output, copies the input symbol.
ANY = "*"

_STEPS_PER_CHUNK = 512


class Arc(NamedTuple):
    """A weighted state transition. A weight of zero rejects the symbol in the source state."""

    source: Hashable
    reads: str
    target: Hashable
    writes: str = ANY
    weight: float = 1.0


class Transducer:
    """A weighted transducer that starts in the source state of its first arc and accepts in the `final` states."""

    def __init__(self, arcs: Sequence[Arc], final: Collection[Hashable]) -> None:
        self.start = arcs[0].source
        self.final = set(final)
        self.arcs = arcs
        self._leaving = defaultdict(list)
        for arc in arcs:
            self._leaving[arc.source, arc.reads].append(arc)

    def steps(self, state: Hashable, symbol: str) -> list[Arc]:
        """Return the nonzero-weight arcs from `state` that match `symbol`, with `ANY` replaced by that symbol."""
        arcs = self._leaving.get((state, symbol)) or self._leaving.get((state, ANY), [])
        return [
            arc._replace(reads=symbol, writes=arc.writes.replace(ANY, symbol))
            for arc in arcs
            if arc.weight
        ]

    def compose(self, other: Transducer, alphabet: Iterable[str]) -> Transducer:
        """Return the composition that feeds this transducer's output into `other`, for inputs from `alphabet`."""
        states, arcs = [(self.start, other.start)], []
        for state in states:
            for symbol in alphabet:
                for left_arc in self.steps(state[0], symbol):
                    for right_arc in other.steps(state[1], left_arc.writes):
                        target = (left_arc.target, right_arc.target)
                        arcs.append(
                            Arc(
                                state,
                                symbol,
                                target,
                                right_arc.writes,
                                left_arc.weight * right_arc.weight,
                            )
                        )
                        if target not in states:
                            states.append(target)
        return Transducer(
            arcs,
            [
                (left, right)
                for left, right in states
                if left in self.final and right in other.final
            ],
        )


class MarkScorer:
    """Scores the positions where a composed transducer emits `mark`, using the forward-backward algorithm."""

    def __init__(self, transducer: Transducer, mark: str) -> None:
        endpoints = (
            state for arc in transducer.arcs for state in (arc.source, arc.target)
        )
        state_ids = {state: i for i, state in enumerate(dict.fromkeys(endpoints))}
        self._start = np.array(
            [state == transducer.start for state in state_ids], float
        )
        self._final = np.array(
            [state in transducer.final for state in state_ids], float
        )
        self._moves: dict[str, np.ndarray] = {}
        self._marks: dict[str, np.ndarray] = {}
        for arc in transducer.arcs:
            for matrices in (
                (self._moves, self._marks) if arc.writes == mark else (self._moves,)
            ):
                matrix = matrices.setdefault(
                    arc.reads, np.zeros((len(state_ids), len(state_ids)))
                )
                matrix[state_ids[arc.source], state_ids[arc.target]] += arc.weight

    def weights(self, symbols: Sequence[str]) -> list[float]:
        """Return, for each position, the total weight of the accepting paths that emit the mark there."""
        # Checkpoint forward vectors only at chunk boundaries, and recompute the rest during the backward pass.
        chunks = list(batched(symbols, _STEPS_PER_CHUNK))
        checkpoints = [self._start]
        for chunk in chunks[:-1]:
            checkpoints.append(self._forward(checkpoints[-1], chunk)[-1])
        backward, weights = self._final, []
        for chunk, checkpoint in zip(reversed(chunks), reversed(checkpoints)):
            for symbol, forward in zip(
                reversed(chunk), reversed(self._forward(checkpoint, chunk[:-1]))
            ):
                weights.append(
                    float(forward @ self._marks[symbol] @ backward)
                    if symbol in self._marks
                    else 0.0
                )
                backward = self._moves[symbol] @ backward
        return weights[::-1]

    def _forward(self, initial: np.ndarray, symbols: Sequence[str]) -> list[np.ndarray]:
        return list(
            accumulate(
                map(self._moves.__getitem__, symbols), np.matmul, initial=initial
            )
        )
