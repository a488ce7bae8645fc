"""Tests for periodic run detection, validated against pairwise word comparison. The repetitive texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import permutations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchgauge.llm.periodic import runs as detection
from batchgauge.llm.periodic.grammar import RunLengthGrammar
from batchgauge.llm.periodic.runs import collapse_runs, find_runs, periodic_runs
from batchgauge.llm.queries import describe_runs, document_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)


def find_runs_brute_force(
    words: list, min_words: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run, sorted by start and period."""
    symbols = np.array(list(map({}.setdefault, words, range(len(words)))))
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        starts, ends = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        meets_min_length = ends - starts + period >= max(min_words, 2 * period)
        for start, end in zip(
            starts[meets_min_length].tolist(), ends[meets_min_length].tolist()
        ):
            min_periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def expected_run_summary(doc_id: int | None, words: list[bytes]) -> tuple:
    """Build the expected `describe_runs` row for a document."""
    runs = find_runs_brute_force(words)
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest_run = min(
        runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None)
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    collapsed_text = b" ".join(
        word for pos, word in enumerate(words) if pos not in removed_positions
    )
    exponent = 1000 * longest_run[1] // longest_run[2] if runs else None
    return (
        doc_id,
        len(runs),
        *longest_run,
        exponent,
        *(
            hashlib.sha256(data).hexdigest()
            for data in (serialized_runs, collapsed_text)
        ),
    )


def fibonacci_word(length: int) -> str:
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(2, 4), max_size=4), st.integers(1, 5)),
        max_size=6,
    )
)
def test_longest_common_extensions_match_brute_force(repetitions):
    symbols = [
        0,
        2,
        3,
        *(symbol for pattern, count in repetitions for symbol in pattern * count),
        1,
    ]
    grammar = RunLengthGrammar(np.array(symbols))
    pairs = list(permutations(range(1, len(symbols) - 1), 2))
    prefix_lengths = [len(commonprefix([symbols[i:], symbols[j:]])) for i, j in pairs]
    suffix_lengths = [
        len(commonprefix([symbols[:i][::-1], symbols[:j][::-1]])) for i, j in pairs
    ]
    assert grammar.common_prefix(*np.array(pairs).T).tolist() == prefix_lengths
    assert grammar.common_suffix(*np.array(pairs).T).tolist() == suffix_lengths


def test_repetitive_text_compresses_to_small_grammar():
    symbols = [0, *(2 + (char == "a") for char in fibonacci_word(200_000)), 1]
    assert RunLengthGrammar(np.array(symbols)).size < 200


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab", max_size=60), max_size=5), st.sampled_from([1, 5, 12]))
def test_runs_match_brute_force_and_respect_document_boundaries(texts, min_words):
    assert find_runs(texts, min_words) == [
        find_runs_brute_force(list(text), min_words) for text in texts
    ]


@pytest.mark.parametrize(
    "text",
    [fibonacci_word(1500), "".join("ab"[i.bit_count() % 2] for i in range(1500))],
    ids=len,
)
def test_finds_nested_runs_across_multiple_grid_batches(text, monkeypatch):
    monkeypatch.setattr(detection, "_GRID_POINTS_AT_ONCE", 100)
    assert find_runs([text]) == [find_runs_brute_force(list(text))]


def test_run_requires_twelve_words_and_two_full_periods():
    phrase = "abcdefg"
    texts = ["x" * 11, "x" * 12, phrase + phrase[:-1], f"<{phrase * 2}>"]
    assert find_runs(texts) == [[], [(0, 12, 1)], [], [(1, 14, 7)]]


def test_describe_runs_handles_edge_cases_duplicates_and_periodic_texts(spark):
    rng = random.Random(0)
    periodic_texts = [
        f"{generate_text(i, i % 9)} {f'{generate_text(-i, 1 + i % 17)} ' * (i % 6)}{generate_text(-i, i % 4)}"
        for i in range(1, 80)
    ]
    random_texts = [" ".join(rng.choices(["la", "La", "li"], k=300)) for _ in range(10)]
    texts = [
        *EDGE_CASE_TEXTS,
        *periodic_texts,
        *random_texts,
        *["tie " * 12 + "break " + "tie " * 12] * 2,
    ]
    doc_ids = [None, *(i // 2 for i in range(1, len(texts)))]
    docs_df = make_documents_df(spark, texts, doc_ids).withColumns(
        {"runs": F.lit(1), "found": F.lit("x")}
    )
    expected = [
        expected_run_summary(doc_id, (text or "").encode().split())
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert describe_runs(docs_df).collect() == expected
    assert describe_runs(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_runs_match_brute_force(spark, sample_corpus):
    expected = [
        expected_run_summary(row["doc_id"], row["text"].encode().split())
        for row in read_sample_rows(sample_corpus)
    ]
    assert sorted(document_runs(spark, sample_corpus).collect()) == sorted(expected)


def test_long_texts_are_not_truncated(spark):
    page = generate_text(0, 70_000)
    texts = [
        "ha " * 400_000,
        f"Start {page} {page} {page} end",
        f"{page} {'no yes ' * 6}",
    ]
    rows = (
        make_documents_df(spark, texts).select(periodic_runs("text")["runs"]).collect()
    )
    assert [runs for (runs,) in rows] == [
        [(0, 400_000, 1)],
        [(1, 210_000, 70_000)],
        [(70_000, 12, 2)],
    ]


def test_collapse_runs_keeps_one_period_and_preserves_whitespace(spark):
    texts = [None, "", " Menu\n\nbuy  now\nbuy now\nbuy now\nThe end.\n", "no  loop"]
    collapsed = (
        make_documents_df(spark, texts)
        .select(collapse_runs("text", min_words=6))
        .collect()
    )
    assert [text for (text,) in collapsed] == [
        None,
        "",
        " Menu\n\nbuy  now\nThe end.\n",
        "no  loop",
    ]
