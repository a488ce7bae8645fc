"""Distributed multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into substrings, each indexed in its own hash table. By the pigeonhole principle, a code within a
given Hamming radius is close in at least one substring. Tables are partitioned into cells by substring prefix, and a
query is shuffled only to the cells it probes. Each query has its own radius, which shrinks as closer codes are found,
and the search expands iteratively for pending queries only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from batchgauge.functions.sql import named_columns, over
from batchgauge.llm.joins import cogroup_by_cell
from batchgauge.llm.udfs import to_byte_buffers
from batchgauge.session import materialize_as_parquet

_CELL_KEYS = ("length", "table_no", "leading")
_CELL_FIELDS = "length long, table_no long, leading long, key long, code binary"
_HITS_SCHEMA = "query long, key long, distance long, counts boolean"


@dataclass(frozen=True)
class SubstringLayout:
    """Splits `bits`-bit codes into `width`-bit substrings, whose last `local` bits select a bucket within a cell."""

    bits: int
    width: int
    local: int

    @classmethod
    def for_codes(cls, num_codes: int, bits: int, cell_size: int) -> SubstringLayout:
        """Choose a layout with about one substring value per code and about `cell_size` / 2 codes per cell."""
        width = min(max(8, round(log2(num_codes + 1))), 32)
        return cls(bits, width, min(width, max(1, cell_size.bit_length() - 2)))

    @property
    def tables(self) -> int:
        """Number of hash tables, one per substring. Leftover bits are not indexed."""
        return self.bits // self.width

    def values(self, codes: np.ndarray) -> np.ndarray:
        """Extract substring values, one column per table, from codes given as rows of 64-bit words."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)[
            :, : self.tables * self.width
        ]
        substrings = np.pad(
            bits.reshape(len(codes), self.tables, -1),
            ((0, 0), (0, 0), (32 - self.width, 0)),
        )
        return np.packbits(substrings, axis=2).view(">u4")[..., 0].astype(np.int64)

    def allowance(self, radius: int, table_no: int) -> int:
        """Return a table's substring search radius. A code that exceeds it in every table is outside `radius`."""
        return (radius - table_no) // self.tables


def find_near_codes(
    codes: DataFrame,
    queries: DataFrame,
    bits: int,
    nearest: int,
    slack: float,
    cell_size: int,
) -> DataFrame:
    """Pair each `query` with the `key` of every code that has the same `length` and lies within its radius.

    Both inputs must be materialized and distinct on `key`, `length` and `code`. The radius is
    d + `slack` * sqrt(d + 1), where d is the Hamming distance to the `nearest`-th closest code with `counts` set.
    If there are fewer such codes, the radius covers all codes.
    """
    layout = SubstringLayout.for_codes(codes.count(), bits, cell_size)
    postings = materialize_as_parquet(
        codes.mapInArrow(
            partial(_generate_postings, layout), f"{_CELL_FIELDS}, counts boolean"
        )
    )
    probe_cell = partial(_probe_cell, layout, nearest, slack)
    pending = queries.selectExpr("*", f"{bits}L AS radius")
    reach = 2 * layout.tables - 1
    pairs = []
    while not (pairs and pending.isEmpty()):
        probes = materialize_as_parquet(
            pending.mapInArrow(
                partial(_generate_probes, layout, reach), f"{_CELL_FIELDS}, reach long"
            )
        )
        hits = materialize_as_parquet(
            cogroup_by_cell(
                postings, probes, _CELL_KEYS, cell_size, probe_cell, _HITS_SCHEMA
            )
        )
        ranked = hits.filter("counts").selectExpr(
            "*", f"row_number() {over(['query'], ['distance'])} AS place"
        )
        radius_expr = f"least({bits}, bigint(distance + {slack}D * sqrt(distance + 1)))"
        radii = ranked.filter(f"place = {nearest}").select(
            *named_columns(key="query", radius=radius_expr)
        )
        with_radius = materialize_as_parquet(
            pending.drop("radius").join(radii, "key", "left").fillna(bits, "radius")
        )
        completed = with_radius.filter(f"radius <= {reach}").selectExpr(
            "key AS query", "radius"
        )
        pairs.append(
            hits.join(completed, "query")
            .filter("distance <= radius")
            .select("query", "key")
        )
        pending = with_radius.filter(f"radius > {reach}")
        reach = 2 * reach + 1
    return reduce(DataFrame.union, pairs)


def _generate_postings(
    layout: SubstringLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for table_no, substrings in enumerate(
            layout.values(_to_uint64_words(batch["code"])).T
        ):
            cell = dict(
                zip(
                    _CELL_KEYS,
                    [
                        batch["length"],
                        np.full(len(batch), table_no),
                        substrings >> layout.local,
                    ],
                )
            )
            yield pa.record_batch(
                cell | {name: batch[name] for name in ("key", "code", "counts")}
            )


def _generate_probes(
    layout: SubstringLayout, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and cell that may contain a code within `reach`, capped at the query's radius."""
    for batch in batches:
        probe_radii = np.minimum(batch["radius"].to_numpy(), reach)
        for table_no, substrings in enumerate(
            layout.values(_to_uint64_words(batch["code"])).T
        ):
            max_flips = layout.allowance(probe_radii, table_no)
            for mask in _flip_masks(
                layout.width - layout.local, int(max_flips.max())
            ).tolist():
                cell = dict(
                    zip(
                        _CELL_KEYS,
                        [
                            batch["length"],
                            np.full(len(batch), table_no),
                            substrings >> layout.local ^ mask,
                        ],
                    )
                )
                probes = pa.record_batch(
                    cell
                    | {"key": batch["key"], "code": batch["code"], "reach": probe_radii}
                )
                yield probes.filter(max_flips >= mask.bit_count())


def _probe_cell(
    layout: SubstringLayout,
    nearest: int,
    slack: float,
    postings: pa.Table,
    probes: pa.Table,
) -> pa.Table:
    """For each query, return the codes within its `reach` that may be within its radius, plus the nearest codes seen.

    To avoid duplicates, a code is emitted only by the table in which its substring is closest to the query's.
    """
    table_no = postings["table_no"][0].as_py()
    prefix = postings["leading"][0].as_py()
    bucket_mask = (1 << layout.local) - 1
    codes, query_codes = (
        _to_uint64_words(table["code"].combine_chunks()) for table in (postings, probes)
    )
    substrings = layout.values(codes)
    keys = postings["key"].to_numpy()
    is_counted = postings["counts"].to_numpy()
    bucket_order = np.argsort(substrings[:, table_no] & bucket_mask)
    bucket_sizes = np.bincount(
        substrings[:, table_no] & bucket_mask, minlength=bucket_mask + 1
    )
    bucket_ends = np.cumsum(bucket_sizes)
    words = np.ascontiguousarray(codes[bucket_order].T)
    hits = []
    requests = zip(
        query_codes,
        layout.values(query_codes),
        probes["key"].to_pylist(),
        probes["reach"].to_pylist(),
    )
    for query_code, query_substrings, query_key, reach in requests:
        max_flips = (
            layout.allowance(reach, table_no)
            - int(query_substrings[table_no] >> layout.local ^ prefix).bit_count()
        )
        buckets = query_substrings[table_no] & bucket_mask ^ _flip_masks(
            layout.local, max_flips
        )
        probed_sizes = bucket_sizes[buckets]
        positions = np.repeat(
            bucket_ends[buckets] - np.cumsum(probed_sizes), probed_sizes
        ) + np.arange(probed_sizes.sum())
        distances = np.bitwise_count(
            words.take(positions, axis=1) ^ query_code[:, None]
        ).sum(axis=0, dtype=np.int16)
        counted_distances = distances[is_counted[rows := bucket_order[positions]]]
        if len(counted_distances) >= nearest:
            # The nearest codes in this cell already give an upper bound on the radius.
            bound = int(np.partition(counted_distances, nearest - 1)[nearest - 1])
            in_range = distances <= max(
                bound, min(reach, bound + slack * (bound + 1) ** 0.5)
            )
            rows = rows[in_range]
            distances = distances[in_range]
        is_closest = (
            np.bitwise_count(substrings[rows] ^ query_substrings).argmin(axis=1)
            == table_no
        )
        hits.append(
            (
                np.full(is_closest.sum(), query_key),
                rows[is_closest],
                distances[is_closest],
            )
        )
    query_keys, rows, distances = map(np.concatenate, zip(*hits))
    return pa.table(
        {
            "query": query_keys,
            "key": keys[rows],
            "distance": distances.astype(int),
            "counts": is_counted[rows],
        }
    )


@cache
def _flip_masks(bits: int, most: int) -> np.ndarray:
    """Return all masks of width `bits` with no more than `most` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)).astype(int) <= most)


def _to_uint64_words(codes: pa.Array) -> np.ndarray:
    return to_byte_buffers(codes)[0].view(np.uint64).reshape(len(codes), -1)
