"""Train a span classifier from labeler votes on a corpus, then use it to detect or redact PII.

No manual labels are needed. Spans flagged as `certain` are always reported; the classifier scores all other candidates.
Each text is scanned independently and in full, so duplicate rows get identical results. Null and empty texts have no
spans.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgauge.llm.logistic import fit_logistic
from batchgauge.llm.pii.label_model import LabelModel
from batchgauge.llm.pii.labelers import LABELERS, Mention
from batchgauge.llm.pii.patterns import KINDS, Span, find_candidates, sort_spans
from batchgauge.llm.udfs import map_texts
from batchgauge.session import materialize_as_parquet

_RIDGE = 2.0
_SHAPE_CHARACTERS = 40


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression classifier for candidate spans, with the per-kind label models used to train it."""

    weights: Mapping[str, float]
    label_models: Mapping[str, LabelModel]

    def spans(self, text: str) -> list[tuple[Span, bool]]:
        """Return the sorted PII spans with their `certain` flags. Spans added by the classifier never overlap others."""
        candidates = list(find_candidates(text))
        selected = {span: True for span, certain in candidates if certain}
        scored = [
            (self._log_odds(Mention.of(text, span, False)), span)
            for span, certain in candidates
            if not certain
        ]
        covered = bytearray(len(text))
        for span in selected:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        for log_odds, span in sorted(scored, reverse=True):
            if log_odds > 0 and not any(covered[span.start : span.end]):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                selected[span] = False
        return [(span, selected[span]) for span in sort_spans(list(selected))]

    def _log_odds(self, mention: Mention) -> float:
        features = _vote_features(
            mention.kind, _apply_labelers(mention)
        ) | _trait_features(mention.kind, _extract_traits(mention))
        return sum(
            self.weights.get(name, 0.0) * value for name, value in features.items()
        )


def train_classifier(
    documents: DataFrame, max_examples: int = 10_000
) -> SpanClassifier:
    """Train on the `text` column only. Kinds with no candidates, as with empty input, fall back to majority vote.

    Labeler accuracies are estimated from the votes on all candidates; only the count of each distinct vote pattern is
    collected to the driver. The classifier is fitted to the resulting soft labels on at most `max_examples` distinct
    candidates. It also uses their shape and adjacent words, which the labelers may not cover.
    """

    def extract_mentions(text: str) -> list[tuple]:
        mentions = (
            Mention.of(text, span, certain) for span, certain in find_candidates(text)
        )
        return [
            (mention.kind, _apply_labelers(mention), _extract_traits(mention))
            for mention in mentions
        ]

    mentions_col = map_texts(
        extract_mentions,
        "array<struct<kind string, votes array<tinyint>, traits array<string>>>",
        "text",
    )
    mentions = materialize_as_parquet(
        documents.select(F.inline(mentions_col))
        .groupBy("kind", "votes", "traits")
        .count()
    )
    vote_counts = (
        mentions.groupBy("kind", "votes").agg(F.sum("count").alias("times")).collect()
    )

    models, prior = {}, {}
    for kind in KINDS:
        kind_rows = sorted(row for row in vote_counts if row.kind == kind)
        votes = np.array([row.votes for row in kind_rows]).reshape(-1, len(LABELERS))
        models[kind] = LabelModel.fit(votes, np.array([row.times for row in kind_rows]))
        prior.update(
            zip(_vote_features(kind, [1] * len(LABELERS)), models[kind].log_odds())
        )

    examples, targets = [], []
    for kind, votes, traits in sorted(
        _sample_mentions(mentions, max_examples).collect()
    ):
        # The votes fully determine the target, so add a copy without them to make the model learn from traits too.
        examples.append(_vote_features(kind, votes) | _trait_features(kind, traits))
        examples.append(_trait_features(kind, [*traits, "votes hidden"]))
        targets += [models[kind].probability(np.array(votes))] * 2
    return SpanClassifier(fit_logistic(examples, targets, prior, _RIDGE), models)


def detect_pii_spans(text: Column | str, classifier: SpanClassifier) -> Column:
    """Return an array of `kind`, `start`, `end` (code points, exclusive) and `certain`, sorted by start then kind."""
    schema = "array<struct<kind string, start long, end long, certain boolean>>"
    return map_texts(
        lambda value: [(*span, certain) for span, certain in classifier.spans(value)],
        schema,
        text,
    )


def redact(text: Column | str, classifier: SpanClassifier) -> Column:
    """Replace each PII span with a tag such as `<EMAIL>`. Overlapping spans share one tag; nulls are preserved."""

    def redact_text(value: str) -> str | None:
        parts, cursor = [], 0
        for span, _ in classifier.spans(value):
            if span.start >= cursor:
                parts += [value[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        return "".join([*parts, value[cursor:]]) if parts else None

    return F.coalesce(map_texts(redact_text, "string", text), text)


def _sample_mentions(mentions: DataFrame, max_examples: int) -> DataFrame:
    """Take a hash-based stratified sample, roughly balanced across the kinds that have enough mentions."""
    kind_counts = mentions.groupBy("kind").agg(F.count("*").alias("size"))
    sort_key = (F.xxhash64("votes", "traits") / 2.0**64 + 0.5) * F.col("size")
    return (
        mentions.join(F.broadcast(kind_counts), "kind")
        .orderBy(sort_key)
        .limit(max_examples)
        .select("kind", "votes", "traits")
    )


def _apply_labelers(mention: Mention) -> list[int]:
    return [labeler(mention) for labeler in LABELERS]


def _extract_traits(mention: Mention) -> list[str]:
    shape = re.sub(
        r"\d", "9", re.sub(r"[^\W\d]+", "a", mention.value[:_SHAPE_CHARACTERS])
    )
    return [
        f"shape={shape}",
        f"before={''.join(mention.before[-1:])}",
        f"after={''.join(mention.after[:1])}",
    ]


def _vote_features(kind: str, votes: list[int]) -> dict[str, float]:
    return {kind: 1} | {
        f"{kind}:{labeler.__name__}": vote
        for labeler, vote in zip(LABELERS, votes)
        if vote
    }


def _trait_features(kind: str, traits: list[str]) -> dict[str, float]:
    return {f"{kind}:{trait}": 1 for trait in traits}
