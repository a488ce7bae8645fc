"""Near-duplicate detection with SimHash, using a meet-in-the-middle search over Hamming balls.

Two fingerprints within Hamming distance d share a variant at most ceil(d / 2) bits from each. Every distinct
fingerprint emits all variants within that radius, a shuffle groups equal variants, and colliding pairs are verified.

A ball of radius two has 2,081 variants, so they are shuffled in compact form: one row represents all variants of a
fingerprint that share a prefix, and the receiving task expands them.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgauge.llm.components import connected_components
from batchgauge.llm.shingles import shingle_hashes
from batchgauge.llm.udfs import map_texts
from batchgauge.session import materialize_as_parquet

BITS = 64
PREFIX_STEP = 12
MAX_VARIANTS_PER_BUCKET = 2**20
_VOTES_PER_BATCH = 2**15


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash as a long, setting each bit that is set in more than half of the shingle hashes.

    Returns zero for null text or text with no words.
    """

    def compute_fingerprint(value: str) -> int:
        hashes = shingle_hashes(value, shingle_words)
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _VOTES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _VOTES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])

    return map_texts(compute_fingerprint, "long", text)


def find_near_duplicate_groups(
    documents_df: DataFrame, max_distance: int = 4, shingle_words: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its connected component).

    Fingerprints are connected when their Hamming distance is at most `max_distance`. Null and empty texts have
    fingerprint zero and are matched like any other. Duplicate rows are preserved. `component_id` is null only if all
    ids in the component are null. Only `doc_id` and the full `text` are read. Empty input produces empty output.
    """
    members_df = _assign_components(documents_df, max_distance, shingle_words)
    component_ids_df = materialize_as_parquet(
        members_df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return members_df.join(component_ids_df, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents_df: DataFrame, max_distance: int = 4, shingle_words: int = 4
) -> DataFrame:
    """Keep exactly one row with the minimum id per `find_near_duplicate_groups` group, preserving all columns."""
    row_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(
        "identity"
    )
    members_df = _assign_components(
        documents_df.select(row_key.alias("doc_id"), "text"),
        max_distance,
        shingle_words,
    )
    key_counts_df = members_df.groupBy(
        "root", F.col("doc_id").alias("identity")
    ).count()
    min_key = F.min(F.struct(F.isnull("identity.doc_id"), "identity", "count")).alias(
        "first"
    )
    canonical_df = materialize_as_parquet(
        key_counts_df.groupBy("root")
        .agg(min_key)
        .select("first.identity", "first.count")
    )

    keyed_df = documents_df.select(row_key, F.struct("*").alias("row"))
    unique_df = keyed_df.join(canonical_df.filter("count = 1"), "identity", "semi")
    deduplicated_df = keyed_df.join(
        canonical_df.filter("count > 1"), "identity", "semi"
    ).dropDuplicates(["identity"])
    return unique_df.unionByName(deduplicated_df).select("row.*")


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    bucket_size: int = MAX_VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return verified edges (`left`, `right`) with the same connected components as all pairs within `max_distance`.

    Fingerprints that share a variant are paired only with the one nearest to that variant, which preserves
    connectivity. Each task holds about `bucket_size` variants at a time, regardless of fingerprint skew.
    """
    radius = (max_distance + 1) // 2
    distinct_df = materialize_as_parquet(
        fingerprints_df.select("fingerprint").distinct()
    )
    num_buckets = (
        distinct_df.count() * _hamming_ball_size(BITS, radius) // bucket_size + 1
    )
    variants_df = _emit_variants(
        distinct_df, radius, max(PREFIX_STEP, num_buckets.bit_length() + 2), bucket_size
    )

    def find_bucket_collisions(bucket: pa.Table) -> pa.Table:
        return _find_collisions(bucket, radius)

    bucketed_df = variants_df.withColumn(
        "bucket", F.pmod(F.xxhash64("prefix"), F.lit(num_buckets))
    ).drop("prefix")
    pairs_df = (
        bucketed_df.groupBy("bucket")
        .applyInArrow(find_bucket_collisions, "left long, right long")
        .distinct()
    )
    return pairs_df.filter(
        F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_distance
    )


def _assign_components(
    documents_df: DataFrame, max_distance: int, shingle_words: int
) -> DataFrame:
    hashed_df = materialize_as_parquet(
        documents_df.select(
            "doc_id", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    roots_df = connected_components(
        materialize_as_parquet(find_hamming_edges(hashed_df, max_distance))
    ).toDF("fingerprint", "root")
    return materialize_as_parquet(
        hashed_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )


def _emit_variants(
    distinct_df: DataFrame, radius: int, step_bits: int, max_variants: int
) -> DataFrame:
    """Emit one row per fingerprint and variant `prefix`.

    `flips` is the mask of bits flipped so far, and `open` is the number of low bits left to expand. Skewed prefixes
    are extended until their variant count is within the limit.
    """
    num_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pending_df = distinct_df.repartition(num_partitions, "fingerprint").withColumn(
        "flips", F.lit(0).cast("long")
    )
    completed_dfs, suffix_bits = [], BITS
    while True:
        step_bits = min(step_bits, suffix_bits)
        suffix_bits -= step_bits
        masks = [
            (_flip_masks(step_bits, radius - num_flips) << suffix_bits)
            .view(np.int64)
            .tolist()
            for num_flips in range(radius + 1)
        ]
        allowed_masks = F.from_json(F.lit(str(masks)), "array<array<long>>")[
            F.bit_count("flips")
        ]
        prefixes_df = pending_df.select(
            "fingerprint", "flips", F.explode(allowed_masks).alias("more")
        ).selectExpr(
            "fingerprint",
            "flips | more AS flips",
            f"tinyint({suffix_bits}) AS open",
            f"shiftrightunsigned(fingerprint ^ (flips | more), {suffix_bits}) AS prefix",
        )
        variant_count = F.lit(
            [
                _hamming_ball_size(suffix_bits, radius - num_flips)
                for num_flips in range(radius + 1)
            ]
        )[F.bit_count("flips")]
        counts_df = prefixes_df.groupBy("prefix").agg(
            F.sum(variant_count).alias("load")
        )
        skewed_df = materialize_as_parquet(
            counts_df.filter(
                F.col("load") > max(max_variants, _hamming_ball_size(BITS, radius))
            )
        )
        if skewed_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, prefixes_df)
        completed_dfs.append(prefixes_df.join(skewed_df, "prefix", "anti"))
        pending_df, step_bits = (
            materialize_as_parquet(prefixes_df.join(skewed_df, "prefix", "semi")),
            PREFIX_STEP,
        )


def _find_collisions(bucket: pa.Table, radius: int) -> pa.Table:
    """Expand a bucket's variants and pair the fingerprints that share a variant with the one nearest to it."""
    fingerprints, flips = (
        bucket[name].to_numpy().view(np.uint64) for name in ("fingerprint", "flips")
    )
    suffix_bits = bucket["open"].to_numpy()
    flip_counts = np.bitwise_count(flips)
    variants, sources = [], []
    for width in np.unique(suffix_bits).tolist():
        for num_flips in np.unique(flip_counts[suffix_bits == width]).tolist():
            in_group = (suffix_bits == width) & (flip_counts == num_flips)
            masks = _flip_masks(width, radius - num_flips)
            variants.append(
                ((fingerprints[in_group] ^ flips[in_group])[:, None] ^ masks).ravel()
            )
            sources.append(np.repeat(fingerprints[in_group], len(masks)))
    variants = np.concatenate(variants)
    sources = np.concatenate(sources)

    order = np.argsort(variants)
    equals_next = np.diff(variants[order]) == 0
    collision_indices = order[
        np.append(equals_next, False) | np.append(False, equals_next)
    ]
    variants = variants[collision_indices]
    sources = sources[collision_indices]
    order = np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
    variants = variants[order]
    sources = sources[order].view(np.int64)
    nearest = sources[np.searchsorted(variants, variants)]
    pairs = pa.table(
        {"left": np.minimum(nearest, sources), "right": np.maximum(nearest, sources)}
    )
    return (
        pairs.filter(nearest != sources)
        .group_by(["left", "right"], use_threads=False)
        .aggregate([])
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, num_flips) for num_flips in range(radius + 1))


def _flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `radius` bits set."""
    bits = [1 << position for position in range(width)]
    return np.array(
        [
            sum(subset)
            for num_flips in range(radius + 1)
            for subset in combinations(bits, num_flips)
        ],
        np.uint64,
    )
