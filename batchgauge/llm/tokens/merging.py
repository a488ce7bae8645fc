"""Greedy BPE merging: repeatedly merge the highest-scoring pair of adjacent symbols, taking the leftmost on ties."""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from batchgauge.llm.udfs import from_byte_buffers, to_byte_buffers

# Words up to this length use vectorized merging, one merge per step. That is quadratic, so longer words use a heap.
MAX_VECTORIZED_SYMBOLS = 64

_NO_MERGE_RANK = np.iinfo(np.int32).max


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def encode_by_word(
    texts: pa.Array,
    find_boundaries: Callable[[np.ndarray], np.ndarray],
    encode_words: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct word in the batch once.

    `find_boundaries` takes the texts' bytes and flags, for each byte after the first, whether it is safe to split before it.
    """
    data, offsets = to_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = find_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = from_byte_buffers(data, boundaries, pa.string()).dictionary_encode()
    ids = encode_words(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
    )


def append_id(ids: pa.ListArray, token_id: int) -> pa.ListArray:
    """Append `token_id` to every list."""
    offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    values = np.insert(ids.flatten().to_numpy(), offsets[1:], token_id)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), values
    )


class MergeRules:
    """A BPE merge table that maps each symbol pair to its merged symbol and rank."""

    def __init__(self, rules: Iterable[tuple[int, int, int, float]]) -> None:
        """Build the table from (left id, right id, merged id, score) tuples. Higher scores merge first."""
        left, right, merged, scores = map(np.array, zip(*rules))
        self._pairs = pd.Index(left << 32 | right)
        # The last entries are sentinels for pairs without a rule.
        self._merged = np.append(merged, -1).astype(np.int32)
        self._turns = np.append(
            np.unique(-scores, return_inverse=True)[1], _NO_MERGE_RANK
        ).astype(np.int32)
        self._by_pair: dict[int, tuple[int, int]] = {}

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge the symbols of each word, delimited by `offsets`, until no rule applies."""
        lengths = np.diff(offsets)
        long_words = np.flatnonzero(lengths > MAX_VECTORIZED_SYMBOLS)
        merged = [
            self._merge_by_heap(symbols[offsets[word] : offsets[word + 1]].tolist())
            for word in long_words
        ]
        order = [long_words]
        results = [pa.array(merged, pa.list_(pa.int32()))]

        max_length = min(MAX_VECTORIZED_SYMBOLS, int(lengths.max(initial=0)))
        words, rows, ranks = np.empty(0, np.int64), *np.empty(
            (2, 0, max_length), np.int32
        )
        for length in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == length)
            new_rows = symbols[offsets[new_words, None] + np.arange(length)]
            new_ranks = np.full(new_rows.shape, _NO_MERGE_RANK, np.int32)
            new_ranks[:, :-1] = self._turns[
                self._rule(new_rows[:, :-1], new_rows[:, 1:])
            ]
            words = np.append(words, new_words)
            rows = np.vstack([rows, new_rows])
            ranks = np.vstack([ranks, new_ranks])

            best_pos = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(best_pos)), best_pos] == _NO_MERGE_RANK
            order.append(words[is_done])
            results.append(
                pa.ListArray.from_arrays(
                    np.arange(is_done.sum() + 1) * length, rows[is_done].ravel()
                )
            )
            active = np.flatnonzero(~is_done)
            words = words[active]
            rows, ranks = self._merge_once(
                rows.take(active, axis=0), ranks.take(active, axis=0), best_pos[active]
            )
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(order)))

    def _rule(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).reshape(left.shape)

    def _merge_once(
        self, rows: np.ndarray, ranks: np.ndarray, best_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at `best_pos` in each row and update the ranks of the two new adjacent pairs."""
        num_rows, length = rows.shape
        symbols = rows.ravel()
        flat_ranks = ranks.ravel()
        flat_pos = np.arange(num_rows) * length + best_pos
        symbols[flat_pos] = self._merged[
            self._rule(symbols[flat_pos], symbols[flat_pos + 1])
        ]
        flat_ranks[flat_pos] = _NO_MERGE_RANK
        pos_with_prev = flat_pos[best_pos > 0]
        pos_with_next = flat_pos[best_pos < length - 2]
        flat_ranks[pos_with_prev - 1] = self._turns[
            self._rule(symbols[pos_with_prev - 1], symbols[pos_with_prev])
        ]
        flat_ranks[pos_with_next] = self._turns[
            self._rule(symbols[pos_with_next], symbols[pos_with_next + 2])
        ]
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[flat_pos + 1] = False
        return symbols[keep_mask].reshape(num_rows, length - 1), flat_ranks[
            keep_mask
        ].reshape(num_rows, length - 1)

    def _merge_by_heap(self, symbols: list[int | None]) -> list[int]:
        if not self._by_pair:
            self._by_pair = dict(
                zip(
                    self._pairs.tolist(),
                    zip(self._turns.tolist(), self._merged.tolist()),
                )
            )
        size, heap = len(symbols), []
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_rule(left: int) -> tuple[int, int] | None:
            if left < 0 or symbols[left] is None or next_pos[left] == size:
                return None
            return self._by_pair.get(symbols[left] << 32 | symbols[next_pos[left]])

        def push_candidate(left: int) -> None:
            if rule := get_rule(left):
                heapq.heappush(heap, (rule[0], left, rule[1]))

        for position in range(size):
            push_candidate(position)
        while heap:
            rank, left, merged = heapq.heappop(heap)
            if get_rule(left) == (rank, merged):
                right = next_pos[left]
                symbols[left], symbols[right] = merged, None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol is not None]
