"""The difference-cover suffix sort, DC3 (Kärkkäinen, Sanders and Burkhardt, 2006), over all blocks of a corpus.

1. Sort the triples at positions 1 and 2 modulo 3 (the sample) and assign each a lexicographic name from that order.
2. The names form a string two thirds as long. Recursively sort its suffixes to rank the sample.
3. Merge in the remaining suffixes: any two suffixes reach sampled positions at a common offset of at most two symbols.
4. Compare the prefixes of adjacent suffixes.

Every sort is distributed, and names and ranks are global across blocks. The recursion stops once a triple covers the
target prefix length, so its depth does not grow with the corpus. Suffixes that share that prefix end up adjacent, in
arbitrary order.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil

import numpy as np
from pyspark.sql import DataFrame

from batchgauge.llm.suffixes.keys import (
    WindowHasher,
    dense_rank,
    has_equal_neighbour,
    search_splitters,
    radix_argsort,
)
from batchgauge.llm.suffixes.sample_sort import (
    SortQueryResult,
    Block,
    SortQuery,
    SampleSort,
    select_splitters,
)

BLOCK_SCHEMA = "block long, symbols binary, wanted binary"

# Maps a pair of phases (position modulo 3) to the fields used to compare a suffix of the first with one of the second.
# `rank1` and `rank2` are the ranks of the nearest sampled suffixes of phase 1 and 2 at or after the suffix's position.
_COMPARISON_KEYS = {
    (0, 1): ("first", "rank1"),
    (1, 0): ("first", "rank2"),
    (0, 2): ("first", "second", "rank2"),
    (2, 0): ("first", "second", "rank1"),
    (1, 2): ("rank1",),
    (2, 1): ("rank2",),
    (1, 1): ("rank1",),
}


def block_columns(
    block_id: int, data: np.ndarray, suffix_mask: np.ndarray, prefix_length: int
) -> dict[str, list]:
    """Build a `BLOCK_SCHEMA` row from bytes and a mask of the suffixes to sort by their first `prefix_length` bytes.

    Padding makes the length divisible by three at every level and covers the maximum lookahead of any comparison. The
    left padding varies by block, so that periodic text does not fall on the same phase in every block.
    """
    period = 3
    while 3 * period < prefix_length:
        period *= 3
    left_pad = block_id % period
    padding = (left_pad, 4 * period + -(left_pad + len(data)) % period)
    return _serialize_block(
        block_id, np.pad(data, padding), np.pad(suffix_mask, padding)
    )


def find_equal_neighbours(
    sorter: SampleSort, blocks: DataFrame, total_bytes: int, prefix_length: int
) -> SortQueryResult:
    """Sort the selected suffixes of `blocks` and compare each suffix's prefix with those of its neighbours.

    A suffix that shares its prefix with another gets a true reply or an odd-numbered route. Hash collisions can cause
    false positives.
    """
    level, ranked_df = _rank_sample(
        sorter, _RecursionLevel(np.dtype(np.uint8), total_bytes, prefix_length), blocks
    )
    result = sorter.ask(ranked_df, _AdjacentPrefixComparer(level), total_bytes)
    sorter.scratch.release(ranked_df)
    return result


@dataclass(frozen=True)
class _RecursionLevel:
    """One recursion level: a string of `size` symbols whose suffixes are sorted by their first `depth` symbols.

    A byte triple serves as its own lexicographic name, so the second level is `packed` from the stored bytes on read.
    """

    stored: np.dtype
    size: int
    depth: int
    packed: bool = False
    rank: np.dtype | None = None

    @property
    def symbol(self) -> np.dtype:
        return np.dtype(np.uint32) if self.packed else self.stored

    @property
    def holds_bytes(self) -> bool:
        return self.stored == np.uint8

    def reduced(self, **changes: object) -> _RecursionLevel:
        return replace(
            self, size=self.size * 2 // 3, depth=ceil(self.depth / 3), **changes
        )

    def read(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.frombuffer(block["symbols"], self.stored)
        suffix_mask = np.unpackbits(
            np.frombuffer(block["wanted"], np.uint8), count=len(symbols)
        ).view(bool)
        if not self.packed:
            return symbols, suffix_mask
        first, second, third = (
            column.astype(np.uint32) for column in _sampled_triples(symbols)
        )
        return first << 16 | second << 8 | third, _needed_in_sample(suffix_mask)


class _TripleNamer(SortQuery):
    """Assigns order-preserving lexicographic names to a level's sampled triples. Equal triples get equal names."""

    reply = np.dtype(np.uint32)

    def __init__(self, level: _RecursionLevel) -> None:
        self.level = level
        self.record = np.dtype(
            [(name, level.symbol) for name in ("first", "second", "third")]
        )

    def open(self, block):
        triples = self._triples(*self.level.read(block))
        return triples[0], lambda selection: (column[selection] for column in triples)

    def _triples(
        self, symbols: np.ndarray, suffix_mask: np.ndarray
    ) -> list[np.ndarray]:
        return _sampled_triples(symbols)

    def answer(self, records):
        return dense_rank([records[name] for name in self.record.names])


class _BaseCaseRanker(_TripleNamer):
    """Ranks the selected suffixes of the last level by their first triple. Ties are broken arbitrarily."""

    def _triples(self, symbols, suffix_mask):
        return [np.roll(symbols, -offset)[suffix_mask] for offset in range(3)]

    def answer(self, records):
        ranks = np.empty(len(records), self.reply)
        ranks[radix_argsort([records[name] for name in self.record.names])] = np.arange(
            len(records)
        )
        return ranks


class _SuffixMerger(SortQuery):
    """Ranks the selected suffixes of a level, given the ranks of its sample."""

    reply = np.dtype(np.uint32)

    def __init__(self, level: _RecursionLevel) -> None:
        self.level = level
        symbol_fields = [("first", level.symbol), ("second", level.symbol)]
        self.record = np.dtype(
            [
                *symbol_fields,
                ("phase", "u1"),
                ("rank1", level.rank),
                ("rank2", level.rank),
            ]
        )

    def open(self, block):
        symbols, suffix_mask = self.level.read(block)
        sample_mask = _needed_in_sample(suffix_mask)
        positions = np.flatnonzero(suffix_mask)
        ranks = np.zeros(len(sample_mask), self.level.rank)
        ranks[sample_mask] = np.frombuffer(block["ranks"], self.level.rank)
        return symbols[suffix_mask], lambda selection: self._fields(
            symbols, np.split(ranks, 2), positions[selection]
        )

    def _fields(
        self, symbols: np.ndarray, ranks: list[np.ndarray], starts: np.ndarray
    ) -> list[np.ndarray]:
        triple_ids = starts // 3
        return [
            symbols[starts],
            symbols[starts + 1],
            starts - 3 * triple_ids,
            ranks[0][(starts + 1) // 3],
            ranks[1][triple_ids],
        ]

    def splitters(self, sample, count):
        sample = sample[sample["phase"] == 1]
        return select_splitters(sample[np.argsort(sample["rank1"])], count)

    def route(self, records, splitters):
        range_ids = np.zeros(len(records), np.int64)
        for phase, indices in enumerate(_group_by_phase(records)):
            keys = [records[name][indices] for name in _COMPARISON_KEYS[phase, 1]]
            range_ids[indices], _ = search_splitters(
                keys, [splitters[name] for name in _COMPARISON_KEYS[1, phase]]
            )
        return 2 * range_ids

    def answer(self, records):
        """Rank each suffix by counting the smaller suffixes in all three phases, merging the phases pairwise."""
        indices = _group_by_phase(records)
        ranks = np.zeros(len(records), np.uint32)
        for left, right in ((0, 1), (1, 2), (2, 0)):
            key_pairs = zip(
                _COMPARISON_KEYS[left, right], _COMPARISON_KEYS[right, left]
            )
            keys = [
                np.append(records[lkey][indices[left]], records[rkey][indices[right]])
                for lkey, rkey in key_pairs
            ]
            order = radix_argsort(keys)
            is_left = order < len(indices[left])
            num_smaller = np.empty(len(order), np.uint32)
            positions = np.arange(len(order), dtype=np.uint32)
            num_smaller[order] = np.where(
                is_left, positions, np.cumsum(is_left, dtype=np.uint32)
            )
            ranks[np.append(indices[left], indices[right])] += num_smaller
        return ranks


class _AdjacentPrefixComparer(_SuffixMerger):
    """Runs the final merge and compares adjacent suffixes by a 64-bit hash of their prefixes."""

    reply = np.dtype(bool)

    def __init__(self, level: _RecursionLevel) -> None:
        super().__init__(level)
        self.record = np.dtype([*self.record.descr, ("prefix", "u8")])
        self._hash = WindowHasher(level.depth)

    def _fields(self, symbols, ranks, starts):
        return [*super()._fields(symbols, ranks, starts), self._hash(symbols, starts)]

    def route(self, records, splitters):
        """Route records that share a splitter's prefix to its range. A prefix shared by two splitters is a known duplicate."""
        range_ids = super().route(records, splitters) // 2
        bounds = splitters["prefix"]
        if not len(bounds):
            return range_ids
        range_ids -= (range_ids > 0) & (bounds[range_ids - 1] == records["prefix"])
        is_frequent = has_equal_neighbour(bounds, np.arange(len(bounds))).take(
            range_ids, mode="clip"
        )
        return 2 * range_ids + (
            is_frequent & (bounds.take(range_ids, mode="clip") == records["prefix"])
        )

    def answer(self, records):
        return has_equal_neighbour(
            np.ascontiguousarray(records["prefix"]),
            radix_argsort([super().answer(records)]),
        )


def _rank_sample(
    sorter: SampleSort, level: _RecursionLevel, blocks: DataFrame
) -> tuple[_RecursionLevel, DataFrame]:
    """Add the `ranks` of the sampled suffixes that are needed to compare the selected suffixes."""
    next_level, names_df = _name_triples(sorter, level, blocks)
    if next_level.depth <= 3:
        result = sorter.ask(names_df, _BaseCaseRanker(next_level), next_level.size)
        _release_level(sorter, next_level, names_df)
    else:
        next_level, ranked_df = _rank_sample(sorter, next_level, names_df)
        result = sorter.ask(ranked_df, _SuffixMerger(next_level), next_level.size)
        sorter.scratch.release(ranked_df)

    range_bits = result.range_bits
    rank_dtype = _name_dtype(result)

    def with_ranks(block: Block, routes: np.ndarray, local_ranks: np.ndarray) -> dict:
        # Randomize the ranks of suffixes that equal a splitter to avoid skew: a frequent passage spreads over many ranges.
        is_tied = routes & 1 == 1
        local_ranks[is_tied] = np.random.default_rng(block["block"]).integers(
            1 << min(range_bits, 32), size=is_tied.sum()
        )
        ranks = routes.astype(rank_dtype) << range_bits | local_ranks
        return {name: [value] for name, value in block.items()} | {
            "ranks": [ranks.tobytes()]
        }

    ranked_df = sorter.deliver(
        result, blocks, with_ranks, f"{BLOCK_SCHEMA}, ranks binary"
    )
    _release_level(sorter, level, blocks)
    return replace(level, rank=rank_dtype), ranked_df


def _name_triples(
    sorter: SampleSort, level: _RecursionLevel, blocks: DataFrame
) -> tuple[_RecursionLevel, DataFrame]:
    """Build the next level from the lexicographic names of the phase 1 triples, followed by those of phase 2."""
    if level.symbol == np.uint8:
        return level.reduced(packed=True), blocks
    result = sorter.ask(blocks, _TripleNamer(level), level.reduced().size)
    range_bits = result.range_bits
    dtype = _name_dtype(result)

    def build_reduced_block(
        block: Block, routes: np.ndarray, local_ranks: np.ndarray
    ) -> dict:
        _, suffix_mask = level.read(block)
        return _serialize_block(
            block["block"],
            routes.astype(dtype) << range_bits | local_ranks,
            _needed_in_sample(suffix_mask),
        )

    return level.reduced(stored=dtype, packed=False), sorter.deliver(
        result, blocks, build_reduced_block, BLOCK_SCHEMA
    )


def _release_level(
    sorter: SampleSort, level: _RecursionLevel, blocks: DataFrame
) -> None:
    """Release a finished level's DataFrame, unless it is owned by the caller."""
    if not level.holds_bytes:
        sorter.scratch.release(blocks)


def _sampled_values(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[1::3], values[2::3]])


def _sampled_triples(symbols: np.ndarray) -> list[np.ndarray]:
    return [_sampled_values(np.roll(symbols, -offset)) for offset in range(3)]


def _needed_in_sample(suffix_mask: np.ndarray) -> np.ndarray:
    return _sampled_values(
        suffix_mask | np.roll(suffix_mask, 1) | np.roll(suffix_mask, 2)
    )


def _group_by_phase(records: np.ndarray) -> list[np.ndarray]:
    phases = np.ascontiguousarray(records["phase"])
    return [np.flatnonzero(phases == phase) for phase in range(3)]


def _serialize_block(
    block_id: int, symbols: np.ndarray, suffix_mask: np.ndarray
) -> dict[str, list]:
    return {
        "block": [block_id],
        "symbols": [symbols.tobytes()],
        "wanted": [np.packbits(suffix_mask).tobytes()],
    }


def _name_dtype(result: SortQueryResult) -> np.dtype:
    """Return a dtype wide enough for a route in the high bits and a rank within its range in the low bits."""
    return np.dtype(
        np.uint32
        if (result.routes - 1).bit_length() + result.range_bits <= 32
        else np.uint64
    )
