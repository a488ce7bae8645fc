"""Tests for scaled MinHash sketches against a reference computed from the full shingle sets."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from batchgauge.llm import sketches
from batchgauge.llm.ordering import with_next_text
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def plain_sketch(text: str | None, scale: int = sketches.SCALE) -> list[int]:
    words = (text or "").encode().lower().split()
    shingles = {
        b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words
    }
    return sorted(
        value
        for shingle in shingles
        if (value := xxhash.xxh64_intdigest(shingle, 42)) * scale < 2**64
    )


def test_sketch_contains_every_hash_below_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(0, 50) * 4] * 2,
        generate_text(1, 100_000),
    ]
    sketched_df = make_documents_df(spark, texts).withColumn(
        "hash", sketches.sketch("text")
    )
    columns = (
        "doc_id",
        "hash",
        sketches.to_hex(F.col("hash")),
        sketches.downsample(F.col("hash"), 32),
    )
    for (_, hashes, hex_string, downsampled), text in zip(
        sorted(sketched_df.select(*columns).collect()), texts, strict=True
    ):
        assert (hashes, downsampled) == (plain_sketch(text), plain_sketch(text, 32))
        assert hex_string == "".join(f"{value:016x}" for value in hashes)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    passage = generate_text(2, 1000)
    document = f"{generate_text(3, 60_000)} {passage} {generate_text(4, 60_000)}"
    half_overlap = f"{passage} {generate_text(5, 1000)}"
    pairs = [
        (passage, document),
        (half_overlap, document),
        (generate_text(6, 1000), document),
        (document, passage),
        ("", document),
        (None, ""),
    ]
    containment = sketches.containment(
        sketches.fingerprint("part"), sketches.fingerprint("whole")
    )
    scores = [
        row[0]
        for row in spark.createDataFrame(pairs, "part string, whole string")
        .select(containment)
        .collect()
    ]
    assert scores == [
        1,
        pytest.approx(0.5, abs=0.06),
        0,
        pytest.approx(1 / 121, rel=0.2),
        0,
        1,
    ]


def test_compares_adjacent_documents_and_scores_unrelated_short_texts_zero(spark):
    def reference_fingerprint(text):
        return plain_sketch(text) or [xxhash.xxh64_intdigest(text, 42) | 2**63]

    short_texts = ["the train is late", "buy cheap shoes"]
    assert not any(map(plain_sketch, short_texts))
    texts = [
        *short_texts,
        *EDGE_CASE_TEXTS,
        *(generate_text(n % 4, 10 * n) for n in range(30)),
        "again",
        "again",
    ]
    ids = [
        -9,
        -8,
        *(None if n % 7 == 0 else n // 3 for n in range(len(texts) - 4)),
        99,
        99,
    ]
    sorted_docs = sorted(
        (doc_id is not None, doc_id or 0, text or "", doc_id)
        for doc_id, text in zip(ids, texts)
    )
    expected = Counter()
    for (*_, text, doc_id), (*_, next_text, _) in zip(
        sorted_docs, sorted_docs[1:] + sorted_docs[:1]
    ):
        fingerprint, next_fingerprint = reference_fingerprint(
            text
        ), reference_fingerprint(next_text)
        hex_strings = (
            "".join(f"{value:016x}" for value in hashes)
            for hashes in (fingerprint, next_fingerprint)
        )
        expected[
            doc_id,
            *hex_strings,
            len(set(fingerprint) & set(next_fingerprint)) / len(fingerprint),
        ] += 1

    pairs_df = with_next_text(
        make_documents_df(spark, texts, ids).withColumn("key", F.lit(1))
    ).withColumn("near_next", F.lit("x"))
    compared_df = sketches.compare_texts(pairs_df, "text", next="next_text")
    assert (
        Counter(
            compared_df.select(
                "doc_id", "fingerprint", "next_fingerprint", "near_next"
            ).collect()
        )
        == expected
    )
    assert [row[-1] for row in expected if row[0] == -9] == [0]


def test_merged_sketch_equals_sketch_of_shingle_union(spark):
    first = generate_text(7, 300)
    second = f"{generate_text(7, 100)} {generate_text(8, 200)}"
    expected = sorted({*plain_sketch(first), *plain_sketch(second)})
    pair_df = spark.createDataFrame([(first, second)], "a string, b string")
    assert (
        pair_df.select(
            sketches.merge(sketches.sketch("a"), sketches.sketch("b"))
        ).first()[0]
        == expected
    )

    documents_df = make_documents_df(spark, [first, second, None], [1, 1, 2])
    merged_df = sketches.merge_groups(documents_df, ["doc_id"], sketches.sketch("text"))
    assert sorted(merged_df.collect()) == [(1, value) for value in expected]
