"""Tests for nearest-neighbour search with multi-index hashing, validated against brute-force search."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchgauge.llm.neighbours.multi_index import find_near_codes
from batchgauge.llm.neighbours.search import SearchSettings, find_nearest_neighbours
from batchgauge.llm.queries import nearest_embeddings
from tests.llm.corpora import read_sample_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def assert_high_recall(
    rows, vectors: dict[int, list[float]], query_ids: list[int], k: int
):
    ids = np.array(list(vectors))
    unit_vectors = np.array(list(vectors.values()))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = dict(
            zip(ids.tolist(), unit_vectors @ unit_vectors[ids == query_id][0])
        )
        del similarities[query_id]
        neighbours = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            [similarities[row.vec_id] for row in neighbours], abs=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(similarities, key=similarities.get)[-k:])
        )
    assert len(rows) == k * len(query_ids) and hits >= 0.95 * len(rows)


@pytest.mark.parametrize(
    ("nearest", "slack", "cell_size"), [(1, 0.0, 2**17), (6, 2.0, 700)]
)
def test_finds_each_code_within_hamming_radius_exactly_once(
    spark, nearest, slack, cell_size
):
    def make_codes_df(bits):
        rows = [(key, 3, np.packbits(code).tobytes()) for key, code in enumerate(bits)]
        return spark.createDataFrame(
            rows, "key long, length long, code binary"
        ).coalesce(2)

    rng = np.random.default_rng(nearest)
    centre = rng.random(128) < 0.5
    codes, queries = (
        centre ^ (rng.random((count, 128)) < rng.random((count, 1)) ** 3)
        for count in (1500, 40)
    )
    expected = []
    for query_id, distances in enumerate((queries[:, None] != codes).sum(axis=2)):
        kth_distance = np.sort(distances)[nearest - 1]
        expected += [
            (query_id, key)
            for key in np.flatnonzero(
                distances <= kth_distance + slack * np.sqrt(kth_distance + 1)
            )
        ]
    pairs_df = find_near_codes(
        make_codes_df(codes).withColumn("counts", F.lit(True)),
        make_codes_df(queries),
        128,
        nearest,
        slack,
        cell_size,
    )
    assert sorted(pairs_df.collect()) == expected


def test_recall_on_sample_embeddings(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(data_dir, "embeddings")
    }
    rows = nearest_embeddings(spark, data_dir).collect()
    assert_high_recall(
        rows, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )


def test_recall_on_clustered_vectors_across_multiple_cells_and_blocks(spark):
    rng = np.random.default_rng(0)
    points = (
        2
        + rng.normal(size=(20, 300))[rng.integers(20, size=1200)]
        + 0.5 * rng.normal(size=(1200, 300))
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    settings = SearchSettings(
        code_bits=128, sample_size=400, cell_size=400, block_size=50
    )
    rows = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 60"), 3, settings
    ).collect()
    assert_high_recall(rows, vectors, list(range(60)), 3)


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 0.0]),
        (4, [1e300, 0.0]),
        (5, [-1.0, 0.0]),
        (6, [3.0, 4.0]),
        (6, [3.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.withColumn("shard", F.lit("x")),
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"),
        5,
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 4, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 6, 0.6),
        (0, 4, 5, -1.0),
    ]


def test_neighbours_match_query_dimension(spark):
    common_dim_rows = enumerate(np.random.default_rng(0).normal(size=(100, 8)).tolist())
    rare_dim_rows = [
        (200, [1.0, 0.0]),
        (201, [0.0, 1.0]),
        (202, [-1.0, 0.0]),
        (300, [1.0] * 500),
        (301, [2.0] * 500),
    ]
    vectors_df = spark.createDataFrame(
        [*common_dim_rows, *rare_dim_rows, (400, [1.0])], VECTOR_SCHEMA
    )
    neighbours = sorted(
        row[:3]
        for row in find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 100 = 0"), 3
        ).collect()
    )
    assert [vec_id < 100 for _, _, vec_id in neighbours[:3]] == [True] * 3
    assert neighbours[3:] == [(200, 1, 201), (200, 2, 202), (300, 1, 301)]


def test_many_identical_vectors_are_ranked_by_lowest_id(spark):
    points = np.random.default_rng(0).normal(size=(900, 16))
    points[::3] = points[0]
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), VECTOR_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 3 = 0"),
        2,
        SearchSettings(block_size=100),
    )
    lowest_ids = {
        query_id: [vec_id for vec_id in (0, 3, 6) if vec_id != query_id][:2]
        for query_id in range(0, 900, 3)
    }
    expected = [
        (query_id, rank, vec_id)
        for query_id, vec_ids in lowest_ids.items()
        for rank, vec_id in enumerate(vec_ids, 1)
    ]
    assert sorted(row[:3] for row in neighbours_df.collect()) == expected
