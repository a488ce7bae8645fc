"""Tests for deduplicating passages found in earlier documents against a reference index of all word n-grams."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchgauge.definitions import load_sql_definition
from batchgauge.llm.queries import borrowed_passages
from batchgauge.llm.substrings import dedup
from batchgauge.llm.substrings.automaton import SuffixAutomaton
from batchgauge.llm.substrings.dedup import (
    SubstringDedupSettings,
    with_duplicate_spans,
    remove_duplicate_spans,
)
from batchgauge.llm.substrings.shards import Keying, route
from batchgauge.llm.suffixes.scratch import ScratchSpace
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def reference_substring_dedup(
    texts: list[str | None], ids: list[int | None], window: int
) -> Counter:
    """Return a multiset with each row's ID, word count, duplicate word positions and remaining text."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(
        row for row in zip(ids, tokenized) if row[0] is not None
    ):
        for i in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(words[i : i + window], doc_id)
    rows = Counter()
    for doc_id, words in zip(ids, tokenized):
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_positions = {
            i + n
            for i in starts
            if first_doc_by_ngram[words[i : i + window]] < doc_id
            for n in range(window)
        }
        remaining_text = b" ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        rows[
            doc_id,
            len(words),
            tuple(sorted(duplicate_positions)),
            remaining_text.decode(),
        ] += 1
    return rows


def assert_dedup_matches_reference(spark, texts, ids, settings):
    actual = Counter()
    for row in with_duplicate_spans(
        make_documents_df(spark, texts, ids), settings
    ).collect():
        assert all(
            prev.end < curr.start for prev, curr in zip(row.spans, row.spans[1:])
        )
        actual[
            row.doc_id,
            row.n_words,
            tuple(i for span in row.spans for i in range(*span)),
            row.kept,
        ] += 1
    assert actual == reference_substring_dedup(texts, ids, settings.min_words)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_returns_longest_matches_and_earliest_sources(
    passages, text
):
    lengths, sources = SuffixAutomaton(enumerate(passages)).matching_statistics(text)
    for end, (length, source) in enumerate(zip(lengths, sources, strict=True), 1):
        match_lengths = [
            size
            for size in range(1, end + 1)
            if any(text[end - size : end] in passage for passage in passages)
        ]
        assert length == max(match_lengths, default=0)
        assert not length or source == min(
            n
            for n, passage in enumerate(passages)
            if text[end - length : end] in passage
        )


@pytest.mark.parametrize("broadcast_words", [0, 300])
def test_matches_reference_with_small_and_skewed_shards(spark, broadcast_words):
    passage = generate_text(0, 40)
    words = generate_text(1, 60).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(n, n % 9)}\n{passage} {generate_text(-n - 99, n % 5)}"
            for n in range(2, 40)
        ),
        *[generate_text(50, 80)] * 30,
        " ".join(words),
        "\t".join(["just", *words[:13], "enough"]),
        " ".join(["one", *words[20:32], "short"]),
        " ".join(words[40:]).upper(),
        f"{generate_text(51, 2000)} {generate_text(52, 30)} {generate_text(53, 900)} {generate_text(52, 30)}",
        generate_text(51, 2000)[3000:6000].replace("et", "te", 2),
        "again " * 1500,
        "again " * 14,
    ]
    ids = random.Random(0).sample(range(-(2**62), 2**62 - 1), len(texts))
    assert_dedup_matches_reference(
        spark,
        texts,
        ids,
        SubstringDedupSettings(13, 200, broadcast_words, task_words=300),
    )


@pytest.mark.parametrize("window", [1, 9])
def test_matches_reference_on_two_word_vocabulary_with_null_and_duplicate_ids(
    spark, window
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(40)]
    ids = [rng.choice([None, *range(15)]) for _ in texts]
    assert_dedup_matches_reference(
        spark,
        texts * 2,
        ids * 2,
        SubstringDedupSettings(window, shard_words=60, broadcast_words=100),
    )


def test_hash_collisions_trigger_retry_without_changing_results(spark, monkeypatch):
    @dataclass(frozen=True)
    class CollidingKeying(Keying):
        def _window_keys(self, word_hashes):
            return Keying._window_keys(self, word_hashes) << np.uint64(
                62 if self.seed < 2 else 0
            )

    monkeypatch.setattr(dedup, "Keying", CollidingKeying)
    texts = [
        f"{generate_text(n, 20)} {generate_text(100 + n % 7, 20)}" for n in range(20)
    ]
    assert_dedup_matches_reference(
        spark, texts, list(range(20)), SubstringDedupSettings(shard_words=100)
    )


def test_routes_only_shared_passages_each_to_one_shard(spark):
    boilerplate = generate_text(0, 30)
    texts = [f"{generate_text(n, 200)} {boilerplate}" for n in range(1, 61)]
    passages_df = make_documents_df(spark, texts).selectExpr(
        "doc_id", "X'' AS origin", "0L AS start", "binary(text) AS text"
    )
    with ScratchSpace(spark) as scratch:
        excerpts = route(
            scratch, passages_df, Keying(13, 13, seed=0), shard_words=500
        ).collect()
    assert sorted((row.doc_id, row.is_reference, row.start) for row in excerpts) == [
        (n, not n, 200) for n in range(60)
    ]
    assert {(row.shard, row.text) for row in excerpts} == {(0, boilerplate.encode())}


def test_sample_corpus_matches_sql_definition(spark, sample_corpus):
    expected = run_sql(load_sql_definition("borrowed_passages"), sample_corpus)
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(borrowed_passages(spark, sample_corpus), expected)


def test_span_removal_preserves_whitespace_rows_and_other_columns(spark):
    texts = [
        "one two three",
        " Title\n\none  two\nthree end.\n",
        "one two three",
        None,
        "",
        "one two three",
    ]
    df = make_documents_df(spark, texts, [1, 2, 3, 4, 5, None]).withColumns(
        {"spans": F.lit(7), "origin": F.lit("x")}
    )
    deduped_df = remove_duplicate_spans(
        df.withColumn("row", F.lit(0)), SubstringDedupSettings(min_words=3)
    ).drop("row")
    assert deduped_df.dtypes == df.dtypes
    assert {
        row.doc_id: row.text
        for row in deduped_df.filter("spans = 7 AND origin = 'x'").collect()
    } == {
        1: "one two three",
        2: " Title\n\nend.\n",
        3: "",
        4: None,
        5: "",
        None: "one two three",
    }


def test_handles_empty_input_and_overwrites_colliding_columns(spark):
    result_df = with_duplicate_spans(
        make_documents_df(spark, []).withColumn("kept", F.lit(1))
    )
    assert (result_df.count(), dict(result_df.dtypes)["kept"]) == (0, "string")
