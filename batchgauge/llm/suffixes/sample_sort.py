"""A distributed sample sort for records that are too small and numerous to store one per row.

Records are generated from text blocks and range-partitioned by sampled splitters. Each block packs its records into one
binary row per range. A task sorts a whole range and computes a result for each record, and the results are joined back
to the blocks in the original record order. Ranges have even route ids (0, 2, 4, ...). The odd route between two ranges
is for records whose result follows from the splitter itself. These are not shuffled, so hot keys cannot skew a range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchgauge.llm.suffixes.keys import search_splitters
from batchgauge.llm.suffixes.scratch import ScratchSpace
from batchgauge.llm.udfs import from_byte_buffers, to_byte_buffers

Block = dict[str, object]

SAMPLES_PER_RANGE = 32
MAX_RANGES = 2**17

_MESSAGE_SCHEMA = "block long, route long, is_note boolean, body binary"


class SortQuery:
    """Base class for queries over sorted records. By default, records are ordered lexicographically by their fields."""

    record: np.dtype
    reply: np.dtype

    def open(
        self, block: Block
    ) -> tuple[np.ndarray, Callable[[np.ndarray], Iterable[np.ndarray]]]:
        """Return the first field of each record in a block, and a function that returns all fields for given indices."""
        raise NotImplementedError

    def answer(self, records: np.ndarray) -> np.ndarray:
        """Compute one result for each record in a range."""
        raise NotImplementedError

    def splitters(self, sample: np.ndarray, count: int) -> np.ndarray:
        """Return up to `count` records, in ascending order, that partition the sample evenly."""
        return np.unique(
            select_splitters(
                sample[np.lexsort([sample[name] for name in self.record.names[::-1]])],
                count,
            )
        )

    def route(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return the route id of each record."""
        num_below, is_equal = search_splitters(
            *(
                [rows[name] for name in self.record.names]
                for rows in (records, splitters)
            )
        )
        return 2 * num_below + is_equal


@dataclass(frozen=True)
class SortQueryResult:
    """The stored results of a query. Route ids are below `routes`, and each range has fewer than `2 ** range_bits` records."""

    tables: list[DataFrame]
    reply: np.dtype
    routes: int
    range_bits: int


@dataclass(frozen=True)
class SampleSort:
    """A sample sort with about `range_size` records per range, or more if needed to stay within `MAX_RANGES`.

    Ranges are processed in waves to limit the shuffle files on disk to about `wave_bytes` at any time.
    """

    scratch: ScratchSpace
    range_size: int
    wave_bytes: int

    def ask(
        self, blocks: DataFrame, query: SortQuery, max_records: int
    ) -> SortQueryResult:
        """Sort the records of all blocks and evaluate `query` on them. `max_records` is an upper bound on their count."""
        range_size = max(self.range_size, ceil(max_records / MAX_RANGES))
        sample = np.empty(0, query.record)
        if max_records > range_size:
            sample = _sample_records(
                blocks, query, min(1.0, SAMPLES_PER_RANGE / range_size)
            )
        splitters = query.splitters(sample, len(sample) // SAMPLES_PER_RANGE)

        num_ranges = len(splitters) + 1
        range_bits = (8 * range_size - 1).bit_length()
        num_waves = min(
            num_ranges,
            ceil(num_ranges * range_size * query.record.itemsize / self.wave_bytes),
        )
        tables = [
            self.scratch.store(
                _process_wave(
                    blocks, query, splitters, int(wave[0]), int(wave[-1]), range_bits
                )
            )
            for wave in np.array_split(np.arange(num_ranges), num_waves)
        ]
        return SortQueryResult(tables, query.reply, 2 * num_ranges, range_bits)

    def deliver(
        self,
        query_result: SortQueryResult,
        blocks: DataFrame,
        transform: Callable[[Block, np.ndarray, np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Apply `transform` to each block, its records' routes and their results (zero for odd routes), and store the output."""
        result_dtype = query_result.reply
        route_dtype = _route_dtype(query_result.routes)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def apply_results(block: pa.Table, messages: pa.Table) -> pa.Table:
            payloads = messages.sort_by(
                [("is_note", "descending"), ("route", "ascending")]
            )["body"].combine_chunks()
            num_route_maps = pc.sum(messages["is_note"]).as_py()
            routes = sum(
                np.frombuffer(zstandard.decompress(route_map.as_py()), route_dtype)
                for route_map in payloads[:num_route_maps]
            )
            shuffled = np.flatnonzero(routes & 1 == 0)
            results = np.zeros(len(routes), result_dtype)
            results[shuffled[np.argsort(routes[shuffled], kind="stable")]] = (
                to_byte_buffers(payloads[num_route_maps:])[0].view(result_dtype)
            )
            return pa.table(
                transform(block.to_pylist()[0], routes, results), arrow_schema
            )

        messages = reduce(DataFrame.union, query_result.tables).groupBy("block")
        output_df = self.scratch.store(
            blocks.groupBy("block")
            .cogroup(messages)
            .applyInArrow(apply_results, schema)
        )
        self.scratch.release(*query_result.tables)
        return output_df


def select_splitters(sorted_values: np.ndarray, count: int) -> np.ndarray:
    """Return up to `count` values that split a sorted array into equal parts."""
    count = min(count, len(sorted_values))
    return sorted_values[np.arange(1, count + 1) * len(sorted_values) // (count + 1)]


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Yield a partition's rows as dicts, copying only one row at a time."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _sample_records(blocks: DataFrame, query: SortQuery, fraction: float) -> np.ndarray:
    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            leading_keys, get_fields = query.open(block)
            rng = np.random.default_rng(block["block"])
            indices = rng.choice(
                len(leading_keys),
                rng.binomial(len(leading_keys), fraction),
                replace=False,
            )
            if len(indices):
                yield pa.record_batch(
                    {"records": [_records(query, get_fields(indices)).tobytes()]}
                )

    samples = blocks.mapInArrow(sample_partition, "records binary").toArrow()["records"]
    return np.frombuffer(b"".join(samples.to_pylist()), query.record)


def _process_wave(
    blocks: DataFrame,
    query: SortQuery,
    splitters: np.ndarray,
    low: int,
    high: int,
    range_bits: int,
) -> DataFrame:
    """Return the results for ranges `low` to `high`, plus each block's route map (`is_note`), passed through a random range."""
    bounds = splitters[query.record.names[0]]
    route_dtype = _route_dtype(2 * len(splitters) + 2)
    min_key = bounds[low - 1] if low else 0
    max_key = bounds[high] if high < len(bounds) else np.iinfo(bounds.dtype).max

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            leading_keys, get_fields = query.open(block)
            candidates = np.flatnonzero(
                (leading_keys >= min_key) & (leading_keys <= max_key)
            )
            records = _records(query, get_fields(candidates))
            routes = query.route(records, splitters).astype(route_dtype)
            in_wave = (routes >= 2 * low) & (routes <= 2 * high + 1)
            route_map = np.zeros(len(leading_keys), route_dtype)
            route_map[candidates] = routes * in_wave
            metadata_route = 2 * np.random.default_rng(block["block"]).integers(
                low, high + 1
            )
            yield _build_message_batch(
                block["block"],
                [metadata_route],
                pa.array([zstandard.compress(route_map.tobytes(), 1)]),
                is_note=True,
            )

            outgoing = np.flatnonzero(in_wave & (routes & 1 == 0))
            outgoing = outgoing[np.argsort(routes[outgoing], kind="stable")]
            starts = np.flatnonzero(
                np.diff(routes[outgoing].astype(np.int32), prepend=-1)
            )
            payloads = from_byte_buffers(
                records.take(outgoing), np.append(starts, len(outgoing))
            )
            yield _build_message_batch(
                block["block"], routes[outgoing[starts]], payloads
            )

    def evaluate_range(messages: pa.Table) -> pa.Table:
        route_maps = messages.filter(messages["is_note"])
        messages = messages.filter(pc.invert(messages["is_note"]))
        if not len(messages):
            return route_maps
        data, offsets = to_byte_buffers(messages["body"].combine_chunks())
        records = data.view(query.record)
        if len(records) >> range_bits:
            raise RuntimeError(
                f"The sample missed a range of {len(records)} records; raise the range size"
            )
        results = query.answer(records).astype(query.reply)
        payloads = from_byte_buffers(results, offsets // records.itemsize)
        return pa.concat_tables(
            [route_maps, messages.drop_columns("body").append_column("body", payloads)]
        )

    return (
        blocks.mapInArrow(partition_records, _MESSAGE_SCHEMA)
        .groupBy("route")
        .applyInArrow(evaluate_range, _MESSAGE_SCHEMA)
    )


def _records(query: SortQuery, fields: Iterable[np.ndarray]) -> np.ndarray:
    return np.rec.fromarrays(list(fields), query.record).view(query.record, np.ndarray)


def _build_message_batch(
    block_id: int, routes: Iterable[int], payloads: pa.Array, is_note: bool = False
) -> pa.RecordBatch:
    block_ids = np.full(len(payloads), block_id)
    flags = np.full(len(payloads), is_note)
    return pa.record_batch(
        {
            "block": block_ids,
            "route": np.array(routes, np.int64),
            "is_note": flags,
            "body": payloads,
        }
    )


def _route_dtype(num_routes: int) -> np.dtype:
    return np.min_scalar_type(num_routes)
