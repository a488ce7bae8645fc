"""Find periodic runs in text: repeated words, sentences or pages, typical of degenerate model output and templates.

A run is a maximal span of at least `min_words` words in which the smallest period repeats at least twice. Words are
compared exactly, ignoring the whitespace between them.

For each period, words one period apart are compared on a sparse grid that still has a point in every run. Grid sizes
decrease like the harmonic series. Where the two words match, the grammar extends the match in both directions.

Each text is processed independently and in full, regardless of length, so duplicate rows get identical results and no
shuffle is needed. Null and empty texts have no runs. These are Column functions: other columns are unaffected, and
empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from batchgauge.llm.periodic.grammar import RunLengthGrammar
from batchgauge.llm.udfs import iter_bounded_slices, map_text_batches
from batchgauge.llm.words import Span, merge_spans, words_outside_spans, without_words

MIN_WORDS = 12

_GRID_POINTS_AT_ONCE = 2**20


class Run(NamedTuple):
    """A periodic run, measured in words, with a zero-based start."""

    start: int
    length: int
    period: int


def periodic_runs(text: Column | str, min_words: int = MIN_WORDS) -> Column:
    """Return a struct of `runs`, sorted by start then period, and the space-joined words `kept` by `collapse_runs`."""
    run_type = pa.struct(dict.fromkeys(Run._fields, pa.int64()))

    def detect_batch(texts: pa.Array) -> pa.Array:
        word_lists = _split_words(texts)
        runs = find_runs(word_lists, min_words)
        collapsed = [
            b" ".join(words_outside_spans(words, _repetition_spans(text_runs)))
            for words, text_runs in zip(word_lists, runs)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(runs, pa.list_(run_type)), pa.array(collapsed, "string")],
            ["runs", "kept"],
        )

    return map_text_batches(
        detect_batch,
        "struct<runs array<struct<start long, length long, period long>>, kept string>",
        text,
    )


def collapse_runs(text: Column | str, min_words: int = MIN_WORDS) -> Column:
    """Remove the words after the first period of each run, preserving the remaining whitespace and null values."""

    def collapse_batch(texts: pa.Array) -> pa.Array:
        repetitions = map(_repetition_spans, find_runs(_split_words(texts), min_words))
        return pa.array(
            list(map(without_words, texts.to_pylist(), repetitions)), pa.string()
        )

    return F.when(F.isnotnull(text), map_text_batches(collapse_batch, "string", text))


def find_runs(
    texts: Sequence[Sequence[bytes]], min_words: int = MIN_WORDS
) -> list[list[Run]]:
    """Find the runs in each tokenized text. All texts share one grammar, separated by unique sentinels."""
    lengths = np.array([len(words) for words in texts], np.int64)
    starts = np.cumsum(lengths + 1) - lengths
    tokens = chain(
        [-1],
        chain.from_iterable(
            chain(words, [sentinel]) for sentinel, words in enumerate(texts)
        ),
    )
    token_ids = np.fromiter(map({}.setdefault, tokens, count()), np.int64)
    grammar = RunLengthGrammar(token_ids)
    found = np.empty((0, 3), np.int64)
    for points, periods in _sample_grid_points(starts, lengths, min_words):
        matches = np.flatnonzero(token_ids[points] == token_ids[points + periods])
        points = points[matches]
        periods = periods[matches]
        suffix_lengths = grammar.common_suffix(points, points + periods)
        span_lengths = (
            suffix_lengths + periods + grammar.common_prefix(points, points + periods)
        )
        is_run = span_lengths >= np.maximum(min_words, 2 * periods)
        found = _keep_smallest_periods(
            np.vstack(
                [
                    found,
                    np.column_stack([points - suffix_lengths, span_lengths, periods])[
                        is_run
                    ],
                ]
            )
        )

    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    text_indices = np.searchsorted(starts, found[:, 0], side="right") - 1
    found[:, 0] -= starts[text_indices]
    runs: list[list[Run]] = [[] for _ in texts]
    for text_index, run in zip(text_indices.tolist(), found.tolist()):
        runs[text_index].append(Run(*run))
    return runs


def _sample_grid_points(
    starts: np.ndarray, lengths: np.ndarray, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of grid points and their periods.

    Every run has at least one grid step of consecutive words that match those one period later, so none is missed.
    """
    periods = _concat_ranges(lengths // 2)
    starts, lengths = (np.repeat(values, lengths // 2) for values in (starts, lengths))
    steps = np.maximum(periods, min_words - periods)
    counts = (lengths - periods) // steps
    for low, high in iter_bounded_slices(counts, _GRID_POINTS_AT_ONCE):
        start, step, period = (
            np.repeat(values[low:high], counts[low:high])
            for values in (starts, steps, periods)
        )
        yield start + step * _concat_ranges(counts[low:high]) - 1, period


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate the inclusive ranges 1..n for each n in `counts`."""
    return np.arange(1, counts.sum() + 1) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def _keep_smallest_periods(found: np.ndarray) -> np.ndarray:
    """Deduplicate runs by span, keeping the smallest period. Multiples of a run's period yield the same span."""
    found = found[np.lexsort(found.T[::-1])]
    return found[np.diff(found[:, :2], axis=0, prepend=-1).any(axis=1)]


def _repetition_spans(runs: Sequence[Run]) -> list[Span]:
    return merge_spans((run.start + run.period, run.start + run.length) for run in runs)


def _split_words(texts: pa.Array) -> list[list[bytes]]:
    return [text.split() for text in texts.cast(pa.binary()).to_pylist()]
