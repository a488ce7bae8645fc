"""Approximate nearest neighbour search: retrieve candidates by binary code, then rerank on the original vectors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchgauge.functions.sql import named_columns, over
from batchgauge.llm.joins import cogroup_by_cell
from batchgauge.llm.neighbours.codes import Codebook, as_matrix
from batchgauge.llm.neighbours.multi_index import find_near_codes
from batchgauge.session import materialize_as_parquet


@dataclass(frozen=True)
class SearchSettings:
    """Settings for codebook training and search partitioning.

    Attributes:
        code_bits: Code length in bits. Must be a multiple of 64.
        sample_size: Maximum number of vectors used to fit the rotations and radius slack. All vectors are indexed.
        target_recall: Minimum recall that the radius slack must achieve on the sample.
        cell_size: Number of codes, and of queries, that an index task holds at a time.
        block_size: Number of vectors, and of queries, that a reranking task holds at a time.
    """

    code_bits: int = 256
    sample_size: int = 8192
    target_recall: float = 0.99
    cell_size: int = 2**17
    block_size: int = 2**14


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the top `k` neighbours found for each query, ranked by exact cosine similarity, then by ascending id.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query is compared with vectors of the same
    dimension, never matches its own id, and gets fewer than `k` results only if there are too few such vectors. Rows
    are dropped if the id is null, or the vector is null, all zeros or has a non-finite value. Results are deduplicated
    by id, keeping the best score. If either input is empty, so is the result.
    """
    # Among duplicate vectors, keep the k + 1 smallest ids: k possible results, plus one that may be the query itself.
    copy_no = F.dense_rank().over(
        Window.partitionBy(F.xxhash64("embedding"), F.hash("embedding")).orderBy(
            "vec_id"
        )
    )
    points = materialize_as_parquet(
        _filter_valid_vectors(vectors)
        .withColumn("copy_no", copy_no)
        .filter(f"copy_no <= {k + 1}")
        .drop("copy_no")
    )
    sample = (
        points.orderBy(F.xxhash64("vec_id", "embedding"))
        .limit(settings.sample_size)
        .toArrow()["embedding"]
    )
    codebook = Codebook.fit(
        sample.combine_chunks(), settings.code_bits, k, settings.target_recall
    )
    points, queries = (
        materialize_as_parquet(_with_codes(df, codebook))
        for df in (points, _filter_valid_vectors(queries).distinct())
    )

    # Count only one code per id, so the k + 1 nearest counted codes cover k ids other than the query's.
    code_cols = ["key", "length", "code"]
    counts_flag = named_columns(counts=f"row_number() {over(['vec_id'], ['key'])} = 1")
    codes = materialize_as_parquet(
        points.groupBy(*code_cols)
        .agg(*named_columns(vec_id="min(vec_id)"))
        .select(*code_cols, *counts_flag)
    )
    query_codes = materialize_as_parquet(queries.select(*code_cols).distinct())
    pairs = find_near_codes(
        codes,
        query_codes,
        settings.code_bits,
        k + 1,
        codebook.slack,
        settings.cell_size,
    )

    block = named_columns(
        block=f"pmod(key, {max(1, ceil(2 * points.count() / settings.block_size))})"
    )
    candidates = pairs.groupBy("query", *block).agg(
        *named_columns(keys="collect_list(key)")
    )
    requests = materialize_as_parquet(candidates).join(
        queries.drop("code").withColumnRenamed("key", "query"), "query"
    )
    score_schema = "query_id long, vec_id long, score double"
    scored = cogroup_by_cell(
        points.select("*", *block),
        requests,
        ["length", "block"],
        settings.block_size,
        partial(_rerank, k),
        score_schema,
    )

    best_scores = scored.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    embedding_type = (
        "array<float>"
        if dict(df.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(embedding_type)
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _with_codes(df: DataFrame, codebook: Codebook) -> DataFrame:
    """Add each vector's `length` and binary `code`, and a hash of both as `key`."""

    @F.arrow_udf("binary")
    def encode(embeddings: pa.Array) -> pa.Array:
        return codebook.encode(embeddings)

    encoded = df.withColumn("code", encode("embedding"))
    return encoded.select(
        "*",
        *named_columns(length="bigint(size(embedding))", key="xxhash64(length, code)"),
    )


def _rerank(k: int, points: pa.Table, requests: pa.Table) -> pa.Table:
    """Return each query's top `k` distinct ids by cosine similarity, among the points matching its candidate keys."""
    points, results = points.sort_by("key"), []
    ids = points["vec_id"].to_numpy()
    keys = points["key"].to_numpy()
    vectors, queries = (
        as_matrix(table["embedding"].combine_chunks()) for table in (points, requests)
    )
    norms = np.linalg.norm(vectors, axis=1)
    for query_id, query, candidate_keys in zip(
        requests["vec_id"].to_pylist(), queries, requests["keys"]
    ):
        starts, ends = (
            np.searchsorted(keys, candidate_keys.values.to_numpy(), side)
            for side in ("left", "right")
        )
        rows = np.repeat(ends - np.cumsum(ends - starts), ends - starts) + np.arange(
            (ends - starts).sum()
        )
        rows = rows[ids[rows] != query_id]
        # A row-wise sum gives identical vectors identical scores, which matrix multiplication does not guarantee.
        scores = (vectors[rows] * query).sum(axis=1) / (
            norms[rows] * np.linalg.norm(query)
        )
        order = np.lexsort((ids[rows], -scores))
        top_k = order[np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]]
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
