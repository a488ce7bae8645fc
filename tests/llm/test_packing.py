"""Tests for sequence packing under token, segment and loss-token limits, validated by reconstructing the examples."""

from __future__ import annotations

import zlib
from collections import defaultdict
from dataclasses import astuple
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchgauge.llm.packing import (
    SequenceLimits,
    tokenize_example,
    assign_sequences,
    pack_sequences,
    place,
)
from batchgauge.llm.queries import (
    BYTE_VOCABULARY,
    INSTRUCTION_LIMITS,
    packed_conversations,
    packed_sequences,
)
from batchgauge.llm.tokens.byte_level import ByteLevelTokenizer
from batchgauge.llm.tokens.merging import resolve_vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, read_sample_rows


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(BYTE_VOCABULARY))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def group_contiguous_rows(rows, key_col: str, position_col: str) -> dict:
    """Group rows by key in position order, asserting that each group has no gaps or overlaps."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[position_col]):
        assert row[position_col] == sum(
            previous.length for previous in groups[row[key_col]]
        )
        groups[row[key_col]].append(row)
    return groups


def test_packs_entire_sample_corpus_with_low_padding(spark, sample_corpus, ids_of):
    rows = packed_sequences(spark, sample_corpus).collect()
    by_document = group_contiguous_rows(rows, "doc_id", "start")
    for document in read_sample_rows(sample_corpus):
        token_ids, doc_rows = (
            np.array([*ids_of(document["text"]), 0], "<u4"),
            by_document[document["doc_id"]],
        )
        assert (
            {row.doc_tokens for row in doc_rows}
            == {sum(row.length for row in doc_rows)}
            == {len(token_ids)}
        )
        assert all(
            row.ids_crc32 == zlib.crc32(token_ids[row.start : row.start + row.length])
            for row in doc_rows
        )

    token_counts = [
        sum(row.length for row in group)
        for group in group_contiguous_rows(rows, "sequence_id", "offset").values()
    ]
    assert max(token_counts) <= 1024 and sum(token_counts) > 0.99 * 1024 * len(
        token_counts
    )


def test_instruction_packing_respects_token_segment_and_loss_limits(spark, ids_of):
    # Synthetic prompt/response pairs.
    examples = [
        (generate_text(i, i % 23), generate_text(-i, i % 7)) for i in range(120)
    ]
    examples += [
        *zip(EDGE_CASE_TEXTS, reversed(EDGE_CASE_TEXTS)),
        (generate_text(1, 900), generate_text(2, 900)),
        *[(None, None)] * 30,
    ]
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=40)
    tokenizer = ByteLevelTokenizer(resolve_vocabulary_path(BYTE_VOCABULARY))
    examples_df = spark.createDataFrame(
        [(i, *texts) for i, texts in enumerate(examples)], ["serial", "row", "pool"]
    )
    segments_df = examples_df.select(
        "serial", F.inline(tokenize_example("row", "pool", tokenizer, 7, limits))
    )
    segments_df = segments_df.withColumn("offset", F.lit("clash"))
    rows = assign_sequences(segments_df, limits, pool_size=100).collect()
    sequences = {
        row.sequence_id: row
        for row in pack_sequences(
            segments_df, limits, pad_id=9, pool_size=100
        ).collect()
    }

    for sequence_id, group in group_contiguous_rows(
        rows, "sequence_id", "offset"
    ).items():
        (_, token_ids, segments), used_tokens = sequences[sequence_id], sum(
            row.length for row in group
        )
        assert [(row.serial, row.offset) for row in group] == [
            (segment.serial, segment.offset) for segment in segments
        ]
        assert len(group) <= 4 and sum(row.loss_tokens for row in group) <= 40
        assert used_tokens <= len(token_ids) == 96 and set(token_ids[used_tokens:]) <= {
            9
        }
    by_example = group_contiguous_rows(rows, "serial", "start")
    for example_id, (prompt, response) in enumerate(examples):
        group = by_example[example_id]
        chunks = [
            sequences[row.sequence_id].input_ids[row.offset :][: row.length]
            for row in group
        ]
        assert np.concatenate(chunks).tolist() == [
            *ids_of(prompt),
            *ids_of(response),
            7,
        ]
        assert sum(row.loss_tokens for row in group) == len(ids_of(response)) + 1


def test_sample_conversations_reach_each_limit_and_exclude_prompts_from_loss(
    spark, sample_corpus, ids_of
):
    turns = {
        (row["conv_id"], row["turn"]): row
        for row in read_sample_rows(sample_corpus, "conversations")
    }
    examples, sequence_usage = defaultdict(list), []
    for _, token_ids, segments in packed_conversations(spark, sample_corpus).collect():
        sequence_usage.append(
            (
                sum(segment.length for segment in segments),
                len(segments),
                sum(segment.loss_tokens for segment in segments),
            )
        )
        for segment in segments:
            examples[segment.conv_id, segment.turn].append(
                (
                    segment.start,
                    token_ids[segment.offset :][: segment.length],
                    segment.loss_tokens,
                )
            )

    assert tuple(map(max, zip(*sequence_usage))) == astuple(INSTRUCTION_LIMITS)
    assert examples.keys() == {
        key for key, row in turns.items() if row["role"] == "assistant"
    }
    for (conv_id, turn), chunks in examples.items():
        prompt_ids, response_ids = (
            ids_of(turns.get((conv_id, i), {}).get("text")) for i in (turn - 1, turn)
        )
        assert [token for _, token_ids, _ in sorted(chunks) for token in token_ids] == [
            *prompt_ids,
            *response_ids,
            0,
        ]
        assert sum(loss_count for *_, loss_count in chunks) == len(response_ids) + 1


def test_place_selects_feasible_segment_with_highest_dot_product():
    rng = np.random.default_rng(0)
    capacity = (97, 5, 41)
    lengths = rng.integers(1, 60, 200)
    loss_counts = rng.integers(0, np.minimum(lengths, 41) + 1)
    pending = {
        segment: (length, 1, loss_count)
        for segment, (length, loss_count) in enumerate(
            zip(lengths.tolist(), loss_counts.tolist())
        )
    }
    weights = [
        Fraction(sum(demands), limit**3)
        for demands, limit in zip(zip(*pending.values()), capacity)
    ]
    sequence_id, remaining, expected = 0, capacity, {}
    while pending:
        candidates = [
            segment
            for segment, demands in pending.items()
            if all(demand <= available for demand, available in zip(demands, remaining))
        ]
        if not candidates:
            sequence_id, remaining = sequence_id + 1, capacity
            continue
        best = max(
            candidates,
            key=lambda segment: sum(
                a * b * c for a, b, c in zip(weights, pending[segment], remaining)
            ),
        )
        expected[best] = (sequence_id, capacity[0] - remaining[0])
        remaining = [
            available - demand
            for available, demand in zip(remaining, pending.pop(best))
        ]
    assert (
        dict(enumerate(zip(*place(lengths, loss_counts, SequenceLimits(*capacity)))))
        == expected
    )


def test_complementary_segments_share_a_sequence():
    sequence_ids, offsets = place(
        np.array([5, 5, 5, 5]), np.array([0, 0, 4, 4]), SequenceLimits(10, 8, 4)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [5, 5, 0, 0])


def test_oversized_segment_raises_value_error():
    with pytest.raises(ValueError, match="does not fit"):
        place(np.array([5]), np.array([5]), SequenceLimits(10, 8, 4))
