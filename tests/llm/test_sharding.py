"""Tests for Hilbert curve sharding: curve indexing, shard balance and data skipping."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from batchgauge.llm.queries import document_shards
from batchgauge.llm.sharding import (
    assign_shards,
    with_hilbert_index,
    compute_shard_bounds,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)


def assert_balanced_ordered_shards(rows, num_shards: int):
    sizes = Counter(row.shard for row in rows)
    assert (
        set(sizes) <= set(range(num_shards))
        and max(sizes.values()) - min(sizes[n] for n in range(num_shards)) <= 1
    )
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [(row.shard, row.slot) for row in rows] == [
        (n, slot) for n in range(num_shards) for slot in range(sizes[n])
    ]
    assert all(prev.curve_index <= curr.curve_index for prev, curr in pairwise(rows))


@pytest.mark.parametrize(
    ("axes", "bits"), [("a", 4), ("ab", 4), ("abc", 3), ("abcd", 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells_df = spark.createDataFrame(
        list(product(range(2**bits), repeat=len(axes))), list(axes)
    )
    indexed_df = with_hilbert_index(
        cells_df.withColumn("cell", F.array(*axes)), axes, bits
    )
    rows = sorted(indexed_df.select("curve_index", "cell").collect())
    assert [row.curve_index for row in rows] == list(range(2 ** (bits * len(axes))))
    assert all(
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell)) == 1
        for prev, curr in pairwise(rows)
    )


def test_filter_on_either_skewed_column_prunes_most_shards(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, rng.lognormvariate(0, 3), f"host{rng.randrange(1000):03}")
        for n in range(4000)
    ]
    sharded_df = assign_shards(
        spark.createDataFrame(rows, ["id", "size", "host"]),
        ["size", "host"],
        64,
        ["id"],
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced_ordered_shards(written_df.collect(), 64)
    shard_bounds = compute_shard_bounds(written_df, ["size", "host"]).collect()
    assert (
        sum(bounds.size.low <= 0.3 <= bounds.size.high for bounds in shard_bounds) <= 16
    )
    assert (
        sum(bounds.host.low <= "host700" <= bounds.host.high for bounds in shard_bounds)
        <= 16
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000), *["again"] * 60]
    df = make_documents_df(
        spark, texts, [None, *range(len(EDGE_CASE_TEXTS)), *[99] * 60]
    )
    df = df.withColumns(
        {
            "x0": F.lit("mine"),
            "before": F.lit(1),
            "slot": F.lit(9),
            "void": F.expr("date(NULL)"),
        }
    )
    rows = assign_shards(df, ["lang", "n_chars", "void"], 7, ["doc_id"]).collect()
    assert_balanced_ordered_shards(rows, 7)
    assert Counter((row.text, row.x0, row.before) for row in rows) == Counter(
        (text, "mine", 1) for text in texts
    )


def test_row_order_matches_reference_hilbert_curve_over_ranks(spark):
    def quantize_rank(values, target):
        return int(
            16
            * (sum(value < target for value in values) + values.count(target) / 2)
            / len(values)
        )

    def reference_hilbert_index(x, y):
        distance = 0
        for side in (8, 4, 2, 1):
            right, up = x & side > 0, y & side > 0
            distance += side * side * (3 * right ^ up)
            if not up:
                x, y = (15 - y, 15 - x) if right else (y, x)
        return distance

    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(2, 2)) for _ in range(300)]
    hosts = rng.choices("aaaabcdefghijklmnop", k=300)
    df = spark.createDataFrame(
        list(zip(range(300), sizes, hosts)), ["id", "size", "host"]
    )
    sharded_df = assign_shards(df, ["size", "host"], 7, ["id"], bits=4).orderBy(
        "shard", "slot"
    )
    expected = sorted(
        (
            reference_hilbert_index(
                quantize_rank(sizes, sizes[n]), quantize_rank(hosts, hosts[n])
            ),
            n,
        )
        for n in range(300)
    )
    assert sharded_df.select("curve_index", "id").collect() == expected


def test_shards_sample_corpus_without_python_workers(spark, sample_corpus, monkeypatch):
    # Any step that needed a Python worker would fail to start one.
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    rows = document_shards(spark, sample_corpus).collect()
    assert_balanced_ordered_shards(rows, 16)
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_sample_rows(sample_corpus)
    }
    assert {row[:3] for row in rows} == {
        (doc_id, len(data) + 1, crc32(data)) for doc_id, data in texts.items()
    }
