"""Pack texts into blocks of bounded size and prune the windows that cannot be duplicates.

A window is a substring of the target length within one text. Its anchor is its minimizer: the long substring with the
minimum hash. Equal windows have equal anchors, so a window with a unique anchor can be excluded from the sort without
missing any duplicates. About thirty adjacent windows share each anchor, which makes anchor lookups cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchgauge.llm.suffixes.keys import (
    WindowHasher,
    has_equal_neighbour,
    radix_argsort,
)
from batchgauge.llm.suffixes.sample_sort import SortQuery

PIECES_FIELD = (
    "pieces array<struct<digest binary, copies long, start long, windows long>>"
)

_TEXT_BLOCK_SCHEMA = (
    f"block long, {PIECES_FIELD}, data binary, anchors binary, shares binary"
)
_ANCHOR_CHOICES = 64
_WINDOWS_PER_BATCH = 2**15


class SharedAnchors(SortQuery):
    """Checks whether each anchor occurs more than once."""

    record = np.dtype([("anchor", "u8")])
    reply = np.dtype(bool)

    def open(self, block):
        anchors = np.frombuffer(block["anchors"], np.uint64)
        return anchors, lambda selection: [anchors[selection]]

    def answer(self, records):
        return has_equal_neighbour(
            records["anchor"], radix_argsort([records["anchor"]])
        )


def build_text_blocks(
    texts: DataFrame, window_bytes: int, block_bytes: int
) -> DataFrame:
    """Pack distinct texts (`data`, `copies`) into blocks. Long texts are split so that each window is in one piece.

    Each block contains its `pieces`, their bytes, its windows' `anchors`, and the window count per anchor (`shares`).
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_TEXT_BLOCK_SCHEMA))
    num_candidates = min(
        _ANCHOR_CHOICES, 1 << max(0, (window_bytes // 3).bit_length() - 1)
    )
    hasher = WindowHasher(window_bytes - num_candidates + 1)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, (pieces, data) in enumerate(
            _fill_blocks(batches, window_bytes, block_bytes)
        ):
            anchors, counts = _select_anchors(
                data,
                window_start_mask(pieces, window_bytes),
                hasher,
                window_bytes,
                num_candidates,
            )
            block_id = TaskContext.get().partitionId() << 32 | block_index
            row = {
                "block": block_id,
                "pieces": pieces,
                "data": data,
                "anchors": anchors,
                "shares": counts,
            }
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return texts.mapInArrow(pack_blocks, _TEXT_BLOCK_SCHEMA)


def piece_sizes(pieces: list[dict], window_bytes: int) -> list[int]:
    """Return the size in bytes of each piece in a block."""
    return [piece["windows"] + window_bytes - 1 for piece in pieces]


def window_start_mask(pieces: list[dict], window_bytes: int) -> np.ndarray:
    """Return a mask of the byte positions in a block where a window starts."""
    run_lengths = [
        run_length
        for piece in pieces
        for run_length in (piece["windows"], window_bytes - 1)
    ]
    return np.repeat(np.tile([True, False], len(pieces)), run_lengths)


def copied_window_mask(pieces: list[dict], window_bytes: int) -> np.ndarray:
    """Return a mask of the window start positions in a block that belong to texts with exact duplicates."""
    is_duplicated = np.repeat(
        [piece["copies"] > 1 for piece in pieces], piece_sizes(pieces, window_bytes)
    )
    return window_start_mask(pieces, window_bytes) & is_duplicated


def deduplicate_fragments(
    data: bytes,
    start_mask: np.ndarray,
    window_counts: np.ndarray,
    is_shared: np.ndarray,
    window_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the shared fragments that are first occurrences, and those with a duplicate in the block.

    A fragment is the byte range covered by the windows of one anchor.
    """
    indices, seen = np.flatnonzero(is_shared), {}
    starts = np.flatnonzero(start_mask)[
        (np.cumsum(window_counts, dtype=np.int64) - window_counts)[indices]
    ]
    fragments = map(
        data.__getitem__,
        map(
            slice,
            starts.tolist(),
            (starts + window_counts[indices] + window_bytes - 1).tolist(),
        ),
    )
    first_indices = np.fromiter(
        map(seen.setdefault, fragments, indices.tolist()), np.int64
    )
    occurrences = np.bincount(first_indices, minlength=len(window_counts))
    has_duplicate = np.zeros(len(window_counts), bool)
    has_duplicate[indices] = occurrences[first_indices] > 1
    return occurrences > 0, has_duplicate


def covered_byte_mask(start_mask: np.ndarray, window_bytes: int) -> np.ndarray:
    """Return a mask of the bytes covered by the windows selected by `start_mask`."""
    covered, width = start_mask.copy(), 1
    while step := min(width, window_bytes - width):
        covered[step:] |= covered[:-step].copy()
        width += step
    return covered


def text_spans(
    pieces: list[dict], start_mask: np.ndarray, window_bytes: int
) -> dict[str, list]:
    """Return the spans covered by a block's selected windows, each with its text's `digest`. A text's spans may overlap."""
    run_starts, run_ends = (
        np.flatnonzero(np.diff(start_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    offsets = np.cumsum([0, *piece_sizes(pieces, window_bytes)])
    piece_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    shift = (
        np.array([piece["start"] for piece in pieces])[piece_indices]
        - offsets[piece_indices]
    )
    text_columns = {
        name: [pieces[i][name] for i in piece_indices] for name in ("digest", "copies")
    }
    return text_columns | {
        "start": run_starts + shift,
        "end": run_ends + shift + window_bytes - 1,
    }


def _fill_blocks(
    batches: Iterator[pa.RecordBatch], window_bytes: int, block_bytes: int
) -> Iterator[tuple[list, bytes]]:
    pieces, data = [], bytearray()
    for batch in batches:
        for value, copies in zip(batch["data"], batch["copies"].to_pylist()):
            text = value.as_py()
            digest = hashlib.sha256(text).digest()
            for start in range(0, len(text) - window_bytes + 1, block_bytes):
                piece = text[start : start + block_bytes + window_bytes - 1]
                if pieces and len(data) + len(piece) > block_bytes:
                    yield pieces, bytes(data)
                    pieces, data = [], bytearray()
                pieces.append(
                    {
                        "digest": digest,
                        "copies": copies,
                        "start": start,
                        "windows": len(piece) - window_bytes + 1,
                    }
                )
                data += piece
    if pieces:
        yield pieces, bytes(data)


def _select_anchors(
    data: bytes,
    mask: np.ndarray,
    hasher: WindowHasher,
    length: int,
    num_candidates: int,
) -> tuple[bytes, bytes]:
    anchors, window_counts = bytearray(), bytearray()
    for offset in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        hashes = hasher(
            np.frombuffer(data, np.uint8)[
                offset : offset + _WINDOWS_PER_BATCH + length - 1
            ]
        )
        # Store the position in the low bits so that ties between equal substrings resolve to the leftmost one.
        min_keys = hashes >> 16 << 16 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < num_candidates:
            min_keys = np.minimum(min_keys[:-width], min_keys[width:])
            width = 2 * width
        positions = min_keys.astype(np.uint16)[
            mask[offset : offset + len(min_keys)]
        ].astype(np.int32)
        run_starts = np.flatnonzero(np.diff(positions, prepend=np.int32(-1)) != 0)
        anchors += hashes[positions[run_starts]].tobytes()
        window_counts += (
            np.diff(run_starts, append=len(positions)).astype(np.uint8).tobytes()
        )
    return bytes(anchors), bytes(window_counts)
