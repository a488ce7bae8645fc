"""Apply Python functions to text columns in Arrow batches, keeping all other columns in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 4 * 2**20


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[str], object], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to each sanitized text and return a column of the SQL type `return_type`."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return apply_to_texts(sanitize_text(text))


def map_text_batches(
    func: Callable[..., pa.Array], return_type: str, *texts: Column | str
) -> Column:
    """Apply a vectorized `func` to sanitized texts, passing one array per column and about `BATCH_BYTES` per call."""

    @F.arrow_udf(return_type)
    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for start, end in iter_bounded_slices(
                sum(pc.binary_length(column).to_numpy() for column in columns)
            ):
                yield func(*(column[start:end] for column in columns))

    return apply_to_batches(
        F.struct(
            *(sanitize_text(text).alias(f"text{n}") for n, text in enumerate(texts))
        )
    )


def iter_bounded_slices(
    sizes: np.ndarray, limit: int = BATCH_BYTES
) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive `(start, end)` slices. A slice may exceed `limit` by less than its last row's size."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from buffers, inverting `to_byte_buffers`. Offsets count elements of `data`, not bytes."""
    byte_offsets = (np.asarray(offsets) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        arrow_type,
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data.view(np.uint8))],
    )
