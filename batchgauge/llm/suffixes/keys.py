"""Utilities for composite sort keys of unsigned integer columns, and rolling hashes of byte windows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15


def radix_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that stably sort the rows by `columns`, with the first column as the primary key.

    This is a radix sort with very wide digits. Each digit stores its row's position in its low bits, because NumPy's
    `sort` is several times faster than its `argsort`.
    """
    positions = np.arange(len(columns[0]), dtype=np.uint64)
    position_bits = len(positions).bit_length()
    order = positions.view(np.int64)
    for pass_index, digit in enumerate(
        _radix_digits(columns, 64 - position_bits) if len(order) else ()
    ):
        keys = digit[order] if pass_index else digit
        keys <<= position_bits
        keys |= positions
        keys.sort()
        keys &= (1 << position_bits) - 1
        order = order[keys.view(np.int64)] if pass_index else keys.view(np.int64)
    return order


def dense_rank(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the zero-based dense rank of each row: the number of distinct rows smaller than it."""
    order = radix_argsort(columns)
    is_new_key = np.zeros(len(order), bool)
    ranks = np.empty(len(order), np.uint32)
    for column in columns:
        sorted_values = column[order]
        is_new_key[1:] |= sorted_values[1:] != sorted_values[:-1]
    ranks[order] = np.cumsum(is_new_key, dtype=np.uint32)
    return ranks


def search_splitters(
    columns: Sequence[np.ndarray], splitters: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the number of smaller splitters and whether any splitter equals it.

    The leading 64 bits resolve nearly all rows; only rows that tie with a splitter on those bits are compared in full.
    """
    num_splitters = len(splitters[0])
    num_smaller = np.zeros(len(columns[0]), np.int64)
    is_equal = np.zeros(len(columns[0]), bool)
    if not num_splitters:
        return num_smaller, is_equal
    combined = [np.concatenate(pair) for pair in zip(splitters, columns)]
    prefixes = np.zeros(len(combined[0]), np.uint64)
    free_bits = 64
    for column in combined:
        width = _bit_width(column)
        if num_bits := min(width, free_bits):
            prefixes <<= num_bits
            prefixes |= column >> (width - num_bits)
            free_bits -= num_bits
    bounds = np.sort(prefixes[:num_splitters])
    num_smaller = np.searchsorted(bounds, prefixes[num_splitters:])
    tied_rows = np.flatnonzero(
        bounds.take(num_smaller, mode="clip") == prefixes[num_splitters:]
    )

    exact_ranks = dense_rank(
        [
            column[np.append(np.arange(num_splitters), num_splitters + tied_rows)]
            for column in combined
        ]
    )
    bounds = np.sort(exact_ranks[:num_splitters])
    num_smaller[tied_rows] = np.searchsorted(bounds, exact_ranks[num_splitters:])
    is_equal[tied_rows] = (
        bounds.take(num_smaller[tied_rows], mode="clip") == exact_ranks[num_splitters:]
    )
    return num_smaller, is_equal


def has_equal_neighbour(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal the previous or next value in the given order."""
    equals_next = np.diff(values[order]) == 0
    mask = np.empty(len(values), bool)
    mask[order] = np.append(equals_next, False) | np.append(False, equals_next)
    return mask


class WindowHasher:
    """Computes 64-bit polynomial rolling hashes of all fixed-length windows. Cost is independent of the window length."""

    def __init__(self, length: int) -> None:
        self._length = length
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, data: np.ndarray, starts: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        if len(data) > len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(len(data) * 9 // 8, base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            )
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, self._powers[: len(data)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        num_windows = len(prefix_sums) - self._length
        hashes = prefix_sums[self._length :][starts] - prefix_sums[:num_windows][starts]
        hashes *= self._inverses[:num_windows][starts]
        return hashes


def _radix_digits(columns: Sequence[np.ndarray], width: int) -> Iterator[np.ndarray]:
    """Yield the bits in which rows can differ as new arrays of `width`-bit digits, least significant first."""
    digit = np.zeros(len(columns[0]), np.uint64)
    used_bits = 0
    for column in reversed(columns):
        remaining = column.astype(np.uint64)
        remaining -= remaining.min()
        while used_bits + (remaining_bits := _bit_width(remaining)) > width:
            yield digit | remaining << used_bits
            remaining >>= width - used_bits
            digit, used_bits = np.zeros_like(digit), 0
        remaining <<= used_bits
        digit |= remaining
        used_bits += remaining_bits
    yield digit


def _bit_width(column: np.ndarray) -> int:
    return int(column.max()).bit_length()
