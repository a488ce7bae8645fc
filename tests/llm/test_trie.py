"""Tests for the prefix trie against a dictionary-based reference trie. The conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from batchgauge.llm import trie
from batchgauge.llm.queries import conversation_trie, describe_trie
from batchgauge.llm.trie import count_max_turns, number_turns, build_prefix_trie
from batchgauge.operators.ordered import sorted_blocks
from batchgauge.session import clone_session
from tests.llm.corpora import generate_text, read_sample_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Return the expected output rows of `describe_trie`."""
    rows = set()

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[tuple(conversations[conv_id][depth : depth + 1])].append(conv_id)
        terminal_ids_hash = hashlib.sha256(
            ",".join(map(str, children.pop((), []))).encode()
        ).hexdigest()
        child_stats = [
            visit(child_ids, depth + 1, conv_ids[0], child_text)
            for ((_, child_text),), child_ids in children.items()
        ]
        leaf_count = sum(count for count, _ in child_stats) or 1
        saved_bytes = (len(conv_ids) - 1) * len(text.encode()) + sum(
            child_bytes for _, child_bytes in child_stats
        )
        rows.add(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(children),
                leaf_count,
                saved_bytes,
                terminal_ids_hash,
            )
        )
        return leaf_count, saved_bytes

    visit(sorted(conversations), 0, None, "")
    return rows


def assert_trie_matches_reference(
    rows: list, conversations: dict[int, list[tuple[str, str]]]
):
    expected = expected_trie_nodes(conversations)
    assert (set(rows), len(rows)) == (expected, len(expected))


def build_trie_rows(spark, conversations: dict[int, list[tuple[str, str]]]) -> list:
    rows = [
        (conv_id, 400 * n - 900, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return describe_trie(
        build_prefix_trie(spark.createDataFrame(rows, TURN_SCHEMA), ids_df)
    ).collect()


@pytest.mark.parametrize("at_once", [trie.TURNS_AT_ONCE, 9])
def test_long_branching_conversations_match_reference_across_chunk_levels(
    spark, monkeypatch, at_once
):
    monkeypatch.setattr(trie, "TURNS_AT_ONCE", at_once)
    monkeypatch.setattr(trie, "CHUNK_TURNS", 3)
    rng = random.Random(0)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "héllo"),
        ("userh", "i"),
        ("", ""),
    ]
    prefixes = [rng.choices(turns, k=22) for _ in range(3)]
    ids = rng.sample(range(-(2**18), 2**18), 150)
    conversations = {
        n: rng.choice(prefixes)[: rng.randint(0, 22)] + rng.choices(turns, k=n % 3)
        for n in ids
    }
    assert_trie_matches_reference(build_trie_rows(spark, conversations), conversations)


def test_handles_skew_from_duplicate_conversations_and_shared_first_turn(spark):
    system_turn = ("system", "Be brief.")
    conversations = {
        97 * n: [system_turn] * (n % 3 < 2) + [("user", f"{n}?" if n % 3 else "hi")]
        for n in range(4500)
    }
    assert_trie_matches_reference(build_trie_rows(spark, conversations), conversations)


def test_splits_long_conversation_of_identical_unnumbered_turns_across_ranges(
    spark, monkeypatch
):
    def spy_sorted_blocks(*args):
        range_dfs.append(sorted_blocks(*args))
        return range_dfs[-1]

    range_dfs = []
    uncoalesced_spark = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    monkeypatch.setattr(trie, "TURNS_AT_ONCE", 100)
    monkeypatch.setattr(trie, "sorted_blocks", spy_sorted_blocks)
    turns_df = uncoalesced_spark.range(0, 8000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id) AS conv_id", "int(NULL) AS turn"
    )
    numbered_turns = (
        number_turns(turns_df, ["turn"], count_max_turns(turns_df), "2")
        .drop("turn")
        .collect()
    )

    expected = [(0, n, 4000, 2 * n, 8000) for n in range(1, 4001)] + [
        (n, 1, 1, 2, 2) for n in range(1, 8000, 2)
    ]
    assert sorted(numbered_turns) == expected
    assert (
        max(size for _, size in range_dfs[0].groupBy("range_no").count().collect())
        < 2000
    )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    long_text = generate_text(0, 200_000)
    turns = [
        *[(1, 5, "user", long_text), (1, None, None, None)],
        *[(2, -1, "", ""), (2, 0, "user", long_text), (2, 0, "user", long_text)],
        *[(3, 0, "", ""), (3, 1, "user", f"{long_text}.")],
        (None, 0, "user", "nobody's"),
        *[
            (4, 0, "user", "a"),
            (4, 0, "user", "b"),
            (5, 7, "user", "b"),
            (5, 7, "user", "a"),
        ],
    ]
    df = spark.createDataFrame(turns, TURN_SCHEMA).withColumns(
        {"node": F.lit(1), "depth": F.lit("x"), "item": F.lit(0)}
    )
    empty_turn = ("", "")
    user_turn = ("user", long_text)
    tied_turns = [("user", "a"), ("user", "b")]
    expected = {
        1: [empty_turn, user_turn],
        2: [empty_turn, user_turn, user_turn],
        3: [empty_turn, ("user", f"{long_text}.")],
        4: tied_turns,
        5: tied_turns,
    }
    assert_trie_matches_reference(
        describe_trie(build_prefix_trie(df)).collect(), expected
    )


def test_empty_input_produces_no_root_node(spark):
    assert [
        df.count() for df in build_prefix_trie(spark.createDataFrame([], TURN_SCHEMA))
    ] == [0, 0]


def test_sample_conversations_match_reference(spark, sample_corpus):
    conversations = defaultdict(list)
    for row in sorted(
        read_sample_rows(sample_corpus, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert_trie_matches_reference(
        conversation_trie(spark, sample_corpus).collect(), conversations
    )
