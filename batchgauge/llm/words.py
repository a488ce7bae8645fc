"""Word span utilities. Words are delimited by ASCII whitespace, and a span's end is exclusive."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import batched, chain

Span = tuple[int, int]

_WORD_AND_SPACE_PATTERN = re.compile(r"\S+\s*", re.ASCII)


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def words_outside_spans(words: Sequence, spans: Sequence[Span]) -> Sequence:
    """Return the words not covered by any span. Expects spans as returned by `merge_spans`."""
    boundaries = [0, *chain.from_iterable(spans), len(words)]
    return (
        list(
            chain.from_iterable(
                words[start:end] for start, end in batched(boundaries, 2)
            )
        )
        if spans
        else words
    )


def without_words(text: str, spans: Sequence[Span]) -> str:
    """Remove the words in `spans` (from `merge_spans`) and their trailing whitespace, preserving other whitespace."""
    tokens = _WORD_AND_SPACE_PATTERN.findall(text) if spans else []
    return text[: len(text) - sum(map(len, tokens))] + "".join(
        words_outside_spans(tokens, spans)
    )
