"""Pack training examples into sequences under simultaneous limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011): each sequence is
filled greedily with the piece that fits and whose demands best match its remaining capacity.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from batchgauge.llm.tokens.byte_level import ByteLevelTokenizer
from batchgauge.llm.udfs import map_text_batches, to_byte_buffers
from batchgauge.session import materialize_with_metrics

POOL_SIZE = 4096

_PIECE_COUNTS = ("start", "length", "loss_tokens", "example_tokens")


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence limits on tokens, segments (pieces) and tokens that contribute to the loss."""

    tokens: int = 1024
    segments: int = 32
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be positive")


def tokenize_example(
    prompt: Column | str,
    response: Column | str,
    tokenizer: ByteLevelTokenizer,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> Column:
    """Tokenize an example into an array of pieces, splitting only where it would not fit in an empty sequence.

    An example consists of the prompt, the response and `eos_id`; the last two contribute to the loss. Null texts are
    treated as empty, so a plain document is a response with no prompt. Each piece has its `start` in the example, its
    `length`, its `loss_tokens` count (always the trailing tokens), the total `example_tokens`, and its `ids` as
    little-endian 32-bit integers.
    """
    piece_type = pa.struct(
        [*((name, pa.int64()) for name in _PIECE_COUNTS), ("ids", pa.binary())]
    )

    def split_example(
        prompt_ids: pa.ListScalar, response_ids: pa.ListScalar
    ) -> list[tuple]:
        ids = np.concatenate(
            [prompt_ids.values.to_numpy(), response_ids.values.to_numpy(), [eos_id]]
        ).astype("<u4")
        pieces, start = [], 0
        while start < len(ids):
            loss_start = max(start, len(prompt_ids))
            end = min(len(ids), start + limits.tokens, loss_start + limits.loss_tokens)
            pieces.append(
                (
                    start,
                    end - start,
                    max(0, end - loss_start),
                    len(ids),
                    ids[start:end].tobytes(),
                )
            )
            start = end
        return pieces

    def tokenize_batch(prompts: pa.Array, responses: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    split_example,
                    tokenizer.encode(prompts),
                    tokenizer.encode(responses),
                )
            ),
            pa.list_(piece_type),
        )

    fields = "".join(f"{name} long, " for name in _PIECE_COUNTS)
    return map_text_batches(
        tokenize_batch, f"array<struct<{fields}ids binary>>", prompt, response
    )


def assign_sequences(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence, based on its `length` and `loss_tokens`.

    Rows are hash-partitioned into pools of about `pool_size`, and each pool is packed independently. Sequence ids are
    unique but not consecutive; offsets have no gaps. Existing `sequence_id` and `offset` columns are overwritten.
    Duplicate rows are packed separately, null counts are treated as zero, and a row that exceeds the limits raises an
    error. Empty input produces empty output.
    """
    pooled, num_pools = _assign_pools(pieces, pool_size, F.struct("*").alias("row"))

    def assign_pool_sequences(pool: pa.Table) -> pa.Table:
        return _placed(pool, num_pools, limits).select(["serial", "sequence", "offset"])

    assignments = (
        pooled.drop("row")
        .groupBy("pool")
        .applyInArrow(assign_pool_sequences, "serial long, sequence long, offset long")
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence"))
        .withField("offset", F.col("offset"))
    )
    return pooled.join(assignments, "serial").select(row.alias("row")).select("row.*")


def pack_sequences(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Pack pieces from `tokenize_example` into one training-ready row per `sequence_id`.

    Uses the same packing as `assign_sequences` and shuffles token ids once. `input_ids` is padded to the token limit.
    `segments` lists each piece's other columns and its `offset`, in order, for building attention and loss masks.
    """
    segment = F.struct("*").dropFields("ids", "offset")
    pooled, num_pools = _assign_pools(
        pieces,
        pool_size,
        segment.alias("segment"),
        F.coalesce("ids", F.lit(b"")).alias("ids"),
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = _placed(pool, num_pools, limits).sort_by(
            [("sequence", "ascending"), ("offset", "ascending")]
        )
        sequence_ids, first_rows = np.unique(
            pool["sequence"].to_numpy(), return_index=True
        )
        sequence_lengths = np.add.reduceat(pool["length"].to_numpy(), first_rows)
        ids = np.full((len(sequence_ids), limits.tokens), pad_id, np.int32)
        ids[np.arange(limits.tokens) < sequence_lengths[:, None]] = to_byte_buffers(
            pool["ids"].combine_chunks()
        )[0].view("<u4")
        input_ids = pa.ListArray.from_arrays(
            np.arange(len(ids) + 1) * limits.tokens, ids.ravel()
        )
        bounds = np.append(first_rows, len(pool))
        list_cols = {
            name: pa.ListArray.from_arrays(bounds, pool[name].combine_chunks())
            for name in ("segment", "offset")
        }
        return pa.table(
            {"sequence_id": sequence_ids, "input_ids": input_ids, **list_cols}
        )

    schema = StructType.fromDDL(
        "sequence_id long, input_ids array<int>, offset array<long>"
    )
    packed = pooled.groupBy("pool").applyInArrow(
        pack_pool, schema.add("segment", ArrayType(pooled.schema[0].dataType))
    )
    segments = F.zip_with(
        "segment", "offset", lambda segment, offset: segment.withField("offset", offset)
    )
    return packed.select("sequence_id", "input_ids", segments.alias("segments"))


def place(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence number and offset of each piece in a pool. Scarcer resources weigh more in the dot product."""
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    demands = np.stack([lengths, np.ones_like(lengths), loss_tokens])
    if (demands > capacity[:, None]).any() or (demands < 0).any():
        raise ValueError(f"A piece does not fit into an empty sequence with {limits}")
    group_demands, group_ids, pending_counts = np.unique(
        demands, axis=1, return_inverse=True, return_counts=True
    )
    queue = np.argsort(group_ids, kind="stable")
    group_ends = np.cumsum(pending_counts)
    weighted_demands = (
        group_demands.T * demands.mean(axis=1) / capacity.astype(float) ** 3
    )

    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    sequence, remaining = 0, capacity
    for _ in lengths:
        candidates = np.flatnonzero(
            (pending_counts > 0)
            & (group_demands[0] <= remaining[0])
            & (group_demands[2] <= remaining[2])
        )
        if not len(candidates) or not remaining[1]:
            sequence = sequence + 1
            remaining = capacity
            candidates = np.flatnonzero(pending_counts)
        best_group = candidates[(weighted_demands @ remaining)[candidates].argmax()]
        piece = queue[group_ends[best_group] - pending_counts[best_group]]
        sequences[piece], offsets[piece] = sequence, limits.tokens - remaining[0]
        pending_counts[best_group] -= 1
        remaining = remaining - group_demands[:, best_group]
    return sequences, offsets


def _assign_pools(
    pieces: DataFrame, pool_size: int, *columns: Column
) -> tuple[DataFrame, int]:
    """Return `columns` with each piece's demands, a stable `serial` id and a `pool`, along with the number of pools."""
    demands = (
        F.coalesce(name, F.lit(0)).cast("long").alias(name)
        for name in ("length", "loss_tokens")
    )
    row_id = F.monotonically_increasing_id().alias("serial")
    materialized, (row_count,) = materialize_with_metrics(
        pieces.select(*columns, *demands, row_id), "count(*)"
    )
    num_pools = max(1, ceil(row_count / pool_size))
    return (
        materialized.withColumn("pool", F.pmod(F.xxhash64("serial"), F.lit(num_pools))),
        num_pools,
    )


def _placed(pool: pa.Table, num_pools: int, limits: SequenceLimits) -> pa.Table:
    pool = pool.sort_by("serial")
    local_ids, offsets = place(
        pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
    )
    global_ids = local_ids * num_pools + pool["pool"][0].as_py()
    return pool.append_column("sequence", [global_ids]).append_column(
        "offset", [offsets]
    )
