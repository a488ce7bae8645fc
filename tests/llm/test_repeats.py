"""Tests for exact substring deduplication, validated against brute-force sliding-window counts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchgauge.llm.queries import repeated_passages
from batchgauge.llm.suffixes.keys import (
    WindowHasher,
    dense_rank,
    search_splitters,
    radix_argsort,
)
from batchgauge.llm.suffixes.proof import (
    encode_fragment_locations,
    with_false_positives,
)
from batchgauge.llm.suffixes.repeats import (
    SuffixSettings,
    remove_repeats,
    find_repeated_spans,
)
from batchgauge.llm.suffixes.scratch import ScratchSpace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.probes import collect_plan_metrics


def reference_repeat_spans(
    texts: list[str | None], min_bytes: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[pos : pos + min_bytes])
        for data in encoded
        for pos in range(len(data) - min_bytes + 1)
    )
    spans = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for pos in range(len(data) - min_bytes + 1):
            if counts[hash(data[pos : pos + min_bytes])] > 1:
                repeat_mask[pos : pos + min_bytes] = b"x" * min_bytes
        spans.append([match.span() for match in re.finditer(b"x+", repeat_mask)])
    return spans


def without(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def assert_spans_match_reference(spark, texts, settings):
    rows = sorted(
        find_repeated_spans(make_documents_df(spark, texts), settings).collect()
    )
    expected = reference_repeat_spans(texts, settings.min_bytes)
    assert [[tuple(span) for span in row.spans] for row in rows] == expected
    assert [row.kept for row in rows] == list(map(without, texts, expected))


def test_repeats_match_reference_across_multiple_blocks_ranges_and_waves(spark):
    passage = generate_text(0, 60)
    ascii_text = "".join(random.Random(1).choices("abcdefgh", k=600))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(i, i % 9)} {passage} {generate_text(-i - 99, i % 5)}"
            for i in range(1, 40)
        ),
        f"<{ascii_text[:200]}>",
        f"[{ascii_text[:200]}]",
        f"<{ascii_text[300:499]}>",
        f"[{ascii_text[300:499]}]",
        *[generate_text(50, 80)] * 3,
        generate_text(51, 2000)
        + generate_text(52, 45)
        + generate_text(53, 900)
        + generate_text(52, 45),
        generate_text(51, 2000)[3000:4500].replace("et", "te", 1),
        "xyz" * 3000,
        "q" * 200,
        "r" * 201,
    ]
    settings = SuffixSettings(
        block_bytes=2500, range_size=400, least_wave_bytes=400_000
    )
    assert_spans_match_reference(spark, texts, settings)


@pytest.mark.parametrize("length", [9, 13])
def test_finds_short_repeats_in_random_texts_with_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab\0"[: 2 + (length < 10)], k=rng.randint(0, 150)))
        for _ in range(40)
    ]
    assert_spans_match_reference(
        spark, texts, SuffixSettings(length, block_bytes=500, range_size=64)
    )


@pytest.mark.parametrize("copies", [1, 300])
def test_resolves_hash_collisions_regardless_of_passage_frequency(spark, copies):
    base_text = (
        "The quick brown fox jumps over the lazy dog and then walks home through the forest, where it meets an owl, "
        "two badgers and a very old tortoise who tells long stories about the winter of long ago"
    )
    unique_text, colliding_text = (
        base_text[:184] + suffix for suffix in ("acfaedaaafaahaaa", "gaaiaajdcadeaecb")
    )
    assert (
        len(
            {
                WindowHasher(200)(np.frombuffer(text.encode(), np.uint8))[0]
                for text in (unique_text, colliding_text)
            }
        )
        == 1
    )
    texts = [unique_text, *(f"{colliding_text}{chr(256 + i)}" for i in range(copies))]
    assert_spans_match_reference(
        spark, texts, SuffixSettings(range_size=64 if copies > 1 else 2**19)
    )


def test_duplicate_passage_is_exploded_once_across_partitions(spark):
    locations = encode_fragment_locations(
        np.ones(7, bool), np.arange(7), np.zeros(7, np.int64), np.zeros(7, bool)
    )
    blocks_df = spark.range(0, 12, numPartitions=12).select(
        F.col("id").alias("block"),
        F.expr("binary(if(id = 5, '012345678x', '0123456789'))").alias("symbols"),
        F.lit(locations).alias("fragments"),
    )
    with ScratchSpace(spark) as scratch:
        false_positives_df = (
            with_false_positives(scratch, blocks_df, 4)
            .filter("false_marks IS NOT NULL")
            .select("block", "false_marks")
        )
        assert false_positives_df.collect() == [(5, [6])]
        assert collect_plan_metrics(
            false_positives_df, "GenerateExec", "numOutputRows"
        ) == {"numOutputRows": 2 * 7}


def test_frequent_and_short_texts_do_not_cause_partition_skew(unaided):
    texts = [
        [generate_text(0, 60), None, generate_text(0, 60), generate_text(i % 50, 40)][
            i % 4
        ]
        for i in range(4000)
    ]
    partition_counts_df = (
        find_repeated_spans(make_documents_df(unaided, texts).repartition(4))
        .groupBy(F.spark_partition_id(), "text")
        .count()
    )
    assert max(count for *_, count in partition_counts_df.collect()) < 1000


def test_sample_corpus_repeats_match_reference(spark, sample_corpus):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_corpus)}
    expected = set()
    for (doc_id, text), spans in zip(
        texts.items(), reference_repeat_spans(list(texts.values()), 200)
    ):
        size = len(text.encode())
        deduplicated = without(text, spans)
        expected.add(
            (
                doc_id,
                size,
                size - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert set(repeated_passages(spark, sample_corpus).collect()) == expected


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    shared = "0123456789"
    texts = [
        f"é{shared}ä end",
        f"©{shared}ö",
        None,
        "",
        "a repeated row",
        "a repeated row",
        "short",
        "short",
    ]
    docs_df = make_documents_df(spark, texts, [1, None, 3, 4, 5, 5, 6, 6]).withColumns(
        {"spans": F.lit(7), "row": F.lit("x")}
    )
    deduplicated_df = remove_repeats(docs_df, SuffixSettings(min_bytes=8))
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(deduplicated_df.select("doc_id", "text", "spans").collect()) == {
        (1, " end", 7): 1,
        (None, "", 7): 1,
        (3, None, 7): 1,
        (4, "", 7): 1,
        (6, "short", 7): 2,
    }


def test_composite_key_sort_and_search_match_tuple_ordering():
    rng = np.random.default_rng(0)
    columns = [
        rng.choice(rng.integers(2**64, size=4, dtype=np.uint64), 300) for _ in range(3)
    ]
    rows = list(zip(*(column.tolist() for column in columns)))
    assert [rows[i] for i in radix_argsort(columns)] == sorted(rows)

    insertion_points, matches_splitter = search_splitters(
        columns, [column[:9] for column in columns]
    )
    assert insertion_points.tolist() == [
        sum(splitter < row for splitter in rows[:9]) for row in rows
    ]
    assert matches_splitter.tolist() == [row in rows[:9] for row in rows]


@pytest.mark.parametrize("count", [0, 1, 2, 255, 256, 257])
@pytest.mark.parametrize(
    "widths", [(0,), (8, 8, 32), (3, 55), (1, 56), (64, 0, 64), (32, 32, 40)]
)
def test_stable_sort_and_dense_rank_support_any_key_width(count, widths):
    rng = np.random.default_rng(count)
    columns = [
        rng.choice(rng.integers(2**bits, size=6, dtype=np.uint64), count)
        for bits in widths
    ]
    rows = list(zip(*(column.tolist() for column in columns)))
    assert radix_argsort(columns).tolist() == sorted(range(count), key=rows.__getitem__)
    assert dense_rank(columns).tolist() == list(map(sorted(set(rows)).index, rows))


def test_scratch_tables_are_deleted_on_exit_unless_retained(spark):
    with ScratchSpace(spark) as scratch:
        temp_df = scratch.store(spark.range(5))
        temp_files = temp_df.inputFiles()
        retained_df = scratch.keep(temp_df.filter("id > 1"))
    assert not any(Path.from_uri(file).exists() for file in temp_files)
    assert retained_df.count() == 3
