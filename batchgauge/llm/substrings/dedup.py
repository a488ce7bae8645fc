"""Find and remove passages that also occur in a document with a smaller id, keeping the first occurrence.

Words are compared exactly, ignoring the whitespace between them. A word is a duplicate if it lies in a window of
`min_words` words that also occurs in a document with a smaller `doc_id`. Windows are matched against the original
input, regardless of other removals. Passages that repeat only within one document are kept.

Null, empty and shorter texts are left unchanged, and very long texts are not truncated. Rows that share an id,
including duplicate rows, are not deduplicated against each other. Rows with a null id are excluded from matching.
Only `doc_id` and `text` are used, and an empty input produces an empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from batchgauge.functions.sql import named_columns
from batchgauge.llm.substrings.matching import match
from batchgauge.llm.substrings.shards import PASSAGE_SCHEMA, Keying, route
from batchgauge.llm.suffixes.scratch import ScratchSpace
from batchgauge.llm.udfs import sanitize_text
from batchgauge.llm.words import Span, merge_spans, words_outside_spans, without_words

_ANCHOR_SHARE = 0.6


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Match threshold and partitioning settings for substring deduplication. Only `min_words` affects the result.

    Attributes:
        min_words: Minimum length, in words, of a passage to remove.
        shard_words: Number of words from consecutive documents that each reference shard is drawn from.
        broadcast_words: Maximum total words in the automata broadcast at once. Each word uses about 400 bytes of memory.
        task_words: Number of words that each task streams through a non-broadcast automaton.
    """

    min_words: int = 13
    shard_words: int = 2**18
    broadcast_words: int = 2**18
    task_words: int = 2**21

    def __post_init__(self) -> None:
        if min(self.min_words, self.shard_words, self.task_words) < 1:
            raise ValueError("Passages, shards and tasks must hold at least one word")


def with_duplicate_spans(
    documents: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Add `n_words`, the maximal duplicate `spans` as word offsets, and the `kept` words joined by single spaces.

    Existing columns with these names are overwritten.
    """

    def summarize_spans(text: str, spans: list[Span]) -> tuple[int, list[Span], bytes]:
        words = text.encode().split()
        return len(words), spans, b" ".join(words_outside_spans(words, spans))

    fields = {
        "n_words": "long",
        "spans": "array<struct<start long, end long>>",
        "kept": "string",
    }
    schema = f"struct<{', '.join(map(' '.join, fields.items()))}>"
    df = _join_spans(documents, settings).withColumn(
        "found", _apply_per_row(summarize_spans, schema, sanitize_text("row.text"))
    )
    row = reduce(
        lambda acc, name: acc.withField(name, F.col("found")[name]),
        fields,
        F.col("row"),
    )
    return df.select(row.alias("row")).select("row.*")


def remove_duplicate_spans(
    documents: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove duplicate spans from `text`, preserving all rows and the whitespace of the remaining text."""
    affected_text = F.when(F.isnotnull("spans"), sanitize_text("row.text"))
    text = F.coalesce(
        _apply_per_row(
            lambda text, spans: text and without_words(text, spans),
            "string",
            affected_text,
        ),
        "row.text",
    )
    return (
        _join_spans(documents, settings)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _join_spans(documents: DataFrame, settings: SubstringDedupSettings) -> DataFrame:
    """Left join each input `row` to its duplicate `spans`, which may overlap and are null if there are none."""
    text = sanitize_text("text").cast("binary")
    join_keys = [
        F.col("doc_id").cast("long"),
        F.unhex(F.sha2(text, 256)).alias("origin"),
    ]
    passages = documents.where(F.isnotnull("doc_id")).select(
        *join_keys, *named_columns(start="0L"), text.alias("text")
    )
    rows_df = documents.select(F.struct("*").alias("row"), *join_keys)
    return rows_df.join(
        _find_spans_by_document(passages, settings), ["doc_id", "origin"], "left"
    )


def _find_spans_by_document(
    passages: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Collect each document's duplicate spans by routing and matching until no unmatched passages remain.

    No duplicate is missed: if a window is not in its shard, all its occurrences move to the next pass together.
    The first pass routes by short anchors, leaving unmatched the windows that only share an anchor. Later passes route
    these by the hash of the whole window, each with a new seed, so only hash collisions remain unmatched.
    """
    window_words, span_dfs = settings.min_words, []
    with ScratchSpace(passages.sparkSession) as scratch:
        for seed in count():
            keying = Keying(
                window_words,
                window_words if seed else ceil(_ANCHOR_SHARE * window_words),
                seed,
            )
            excerpts = route(scratch, passages, keying, settings.shard_words)
            results_df = match(
                scratch,
                excerpts,
                window_words,
                settings.broadcast_words,
                settings.task_words,
            )
            scratch.release(excerpts)
            span_dfs.append(results_df.where("end IS NOT NULL"))
            passages = results_df.where("end IS NULL").select(*PASSAGE_SCHEMA.names)
            if passages.isEmpty():
                break
        by_document = reduce(DataFrame.union, span_dfs).groupBy("doc_id", "origin")
        return scratch.keep(
            by_document.agg(*named_columns(spans="collect_set(struct(start, end))"))
        )


def _apply_per_row(
    func: Callable[[str | None, list[Span]], object], return_type: str, text: Column
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        merged_spans = (
            merge_spans((span["start"], span["end"]) for span in spans or ())
            for spans in span_lists.to_pylist()
        )
        return pa.array(
            [func(value.as_py(), spans) for value, spans in zip(texts, merged_spans)],
            arrow_type,
        )

    return apply_udf(text, "spans")
