"""FracMinHash document sketches, which keep every shingle hash below a fixed fraction of the hash range.

Sketch size grows with the text, and each shingle is sampled independently of its context. This supports containment
queries between texts of very different lengths, and the union of sketches equals the sketch of all their shingles.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgauge.llm.shingles import shingle_hashes
from batchgauge.llm.udfs import map_texts, sanitize_text

SCALE = 4


def sketch(text: Column | str, scale: int = SCALE, shingle_words: int = 5) -> Column:
    """Return the full text's sorted, distinct shingle hashes below `2 ** 64 / scale` (about one in `scale`).

    Null and empty texts produce an empty sketch, as may very short ones. Identical texts produce identical sketches.
    """
    if scale < 2:
        raise ValueError("The scale must be at least 2")
    threshold = 2**64 // scale

    def sample_hashes(value: str) -> np.ndarray:
        hashes = shingle_hashes(value, shingle_words)
        sampled = np.sort(hashes[hashes < threshold].view(np.int64))
        return sampled[np.diff(sampled, prepend=-1) != 0]

    return map_texts(sample_hashes, "array<long>", text)


def fingerprint(text: Column | str, scale: int = SCALE) -> Column:
    """Return the sketch, falling back to a hash of the full text if the sketch is empty.

    The fallback hash is negative, so it cannot collide with a sketch value.
    """
    hashes = sketch(text, scale)
    fallback_hash = F.xxhash64(sanitize_text(text)).bitwiseOR(-(2**63))
    return F.when(F.size(hashes) > 0, hashes).otherwise(F.array(fallback_hash))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query's shingles found in the reference, from sketches of the same scale.

    An empty sketch returns 0. With fingerprints, a text whose sketch is empty scores 1 only against itself.
    """
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query)),
        F.lit(0.0),
    )


def compare_texts(
    df: DataFrame, text: Column | str, **other_texts: Column | str
) -> DataFrame:
    """Add the hex `fingerprint` of `text`, plus `<name>_fingerprint` and `near_<name>` for each other text.

    `near_<name>` is the `containment` of `text` in the other text. Input columns of the same names are replaced. Rows
    are compared independently. Empty input produces empty output.
    """
    fingerprints = (
        fingerprint(column).alias(f"text{n}")
        for n, column in enumerate([text, *other_texts.values()])
    )
    query = F.col("text0")
    row = F.col("row").withField("fingerprint", to_hex(query))
    for n, name in enumerate(other_texts, 1):
        reference = F.col(f"text{n}")
        row = row.withField(f"{name}_fingerprint", to_hex(reference)).withField(
            f"near_{name}", containment(query, reference)
        )
    return (
        df.select(F.struct("*").alias("row"), *fingerprints)
        .select(row.alias("row"))
        .select("row.*")
    )


def merge(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def downsample(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a larger `scale` so that sketches of different scales can be compared."""
    return F.filter(hashes, lambda value: value <= 2**64 // scale - 1)


def merge_groups(df: DataFrame, keys: Sequence[str], hashes: Column | str) -> DataFrame:
    """Merge the sketches in each group. Returns one row per group and `hash`, since group size is unbounded."""
    return df.select(*keys, F.explode(hashes).alias("hash")).distinct()


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )
