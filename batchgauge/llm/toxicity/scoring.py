"""Score document toxicity from clause-level attacks, and learn the grammar's lexicon from labels.

A clause's weight is the sum of lexicon weight times grammar weight over its terms. A document's log-odds of being
toxic are `CLEAN_LOG_ODDS` plus the weights of all its clauses. Scores depend only on the text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgauge.llm.logistic import fit_logistic, sigmoid
from batchgauge.llm.simhash import find_near_duplicate_groups
from batchgauge.llm.toxicity.grammar import (
    INSULTS,
    STEM_WILDCARD,
    WORD_PATTERN,
    WORD_CLASSES,
    Grammar,
)
from batchgauge.llm.udfs import (
    BATCH_BYTES,
    iter_bounded_slices,
    map_texts,
    sanitize_text,
)
from batchgauge.session import prepare_lookup_table, materialize, materialize_as_parquet

Lexicon = Mapping[str, float]

CLEAN_LOG_ODDS = -4.0
SEED_LEXICON: Lexicon = dict.fromkeys(
    [*INSULTS, *WORD_CLASSES["violence"].split()], 5.0
)

STEM_LENGTHS = range(3, 9)
MIN_TOXIC_DOCUMENTS = 2
MAX_SAMPLED_DUPLICATES = 8

_L2_PENALTY = 0.05
_L1_PENALTY = 1.0


def score_toxicity(text: Column | str, lexicon: Lexicon = SEED_LEXICON) -> Column:
    """Return a struct of the text's toxicity `score`, from 0 to 1, and the contributing `clauses` with their weights.

    Null and empty texts have no clauses and get the same baseline score as any text without an attack. Texts and
    clauses are never truncated or chunked.
    """
    grammar = Grammar(lexicon)

    def score_text(value: str) -> tuple[float, list[tuple[str, float]]]:
        clauses = [
            (
                clause,
                sum(lexicon[term] * weight for term, weight in term_weights.items()),
            )
            for clause, term_weights in grammar.attacks(value)
        ]
        return sigmoid(CLEAN_LOG_ODDS + sum(weight for _, weight in clauses)), clauses

    return map_texts(
        score_text,
        "struct<score double, clauses array<struct<clause string, weight double>>>",
        text,
    )


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon = SEED_LEXICON, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `text` scores below the threshold, unchanged. Each row is scored independently."""
    return documents.filter(score_toxicity("text", lexicon)["score"] < threshold)


def learn_lexicon(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> dict[str, float]:
    """Extend the seed lexicon and fit its weights to `labels` (`doc_id`, `toxic` 0 or 1).

    Exact and near duplicates with the same label count as one document with the union of their terms. Document
    frequencies of words and stems are computed over all labelled documents. Any term that occurs in at least
    `MIN_TOXIC_DOCUMENTS` toxic documents, and in more toxic than clean ones, is a candidate; there is no cap. Weights
    are fitted on a sample, so only candidates in the sampled toxic documents are collected to the driver and weighted.

    Null labels, null ids and extra columns are ignored. Conflicting labels resolve to toxic. If either input is
    empty, the seed lexicon is returned.

    Args:
        max_examples: Maximum number of sampled documents. At most half are toxic, and each near-duplicate group
            contributes at most `MAX_SAMPLED_DUPLICATES` per label.
    """
    doc_labels = (
        labels.filter(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    )
    labelled = documents.select("doc_id", sanitize_text("text").alias("text")).join(
        prepare_lookup_table(doc_labels), "doc_id"
    )
    grouped = _group_near_duplicates(labelled)
    sample = _sample_groups(grouped, max_examples)
    grammar = Grammar({*SEED_LEXICON, *_select_candidate_terms(grouped, sample)})

    def extract_features(text: str) -> list[tuple[str, float]]:
        weights = Counter()
        for _, term_weights in grammar.attacks(text):
            weights.update(term_weights)
        return list(weights.items())

    features = map_texts(
        extract_features, "array<struct<term string, weight double>>", "text"
    )
    max_weights = (
        sample.select("group", "toxic", F.inline(features))
        .groupBy("group", "toxic", "term")
        .max("weight")
    )
    examples = defaultdict(dict)
    for group, toxic, term, weight in sorted(
        zip(*max_weights.toArrow().to_pydict().values())
    ):
        examples[group, toxic][term] = weight
    targets = [toxic for _, toxic in examples]
    return fit_logistic(
        list(examples.values()),
        targets,
        SEED_LEXICON,
        _L2_PENALTY,
        _L1_PENALTY,
        CLEAN_LOG_ODDS,
        floor=0.0,
    )


def _group_near_duplicates(labelled: DataFrame) -> DataFrame:
    """Assign each row a surrogate id, its near-duplicate `group`, and a `copied` flag for groups with multiple rows."""
    # Include the text in the key, because rows that share an id may have unrelated texts.
    rekeyed = labelled.withColumn("doc_id", F.xxhash64("doc_id", "text"))
    members = materialize_as_parquet(
        find_near_duplicate_groups(rekeyed).drop("fingerprint")
    )
    duplicate_groups = materialize_as_parquet(
        members.groupBy("component_id").count().filter("count > 1")
    )
    duplicates = members.join(duplicate_groups, "component_id", "semi").distinct()
    return rekeyed.join(prepare_lookup_table(duplicates), "doc_id", "left").selectExpr(
        "doc_id",
        "text",
        "toxic",
        "coalesce(component_id, doc_id) AS `group`",
        "component_id IS NOT NULL AS copied",
    )


def _sample_groups(grouped: DataFrame, max_examples: int) -> DataFrame:
    """Sample documents deterministically, taking near-duplicate groups in hash order."""
    row_number = F.row_number().over(
        Window.partitionBy("group", "toxic").orderBy("doc_id")
    )
    members = grouped.select("doc_id", "group", "toxic", row_number.alias("copy_no"))
    members = materialize_as_parquet(
        members.filter(f"copy_no <= {MAX_SAMPLED_DUPLICATES}")
    ).orderBy(F.xxhash64("group"), "copy_no")
    toxic_sample = materialize(members.filter("toxic").limit(max_examples // 2))
    sampled_ids = toxic_sample.union(
        members.filter("NOT toxic").limit(max_examples - toxic_sample.count())
    ).select("doc_id")
    return materialize_as_parquet(
        grouped.join(prepare_lookup_table(sampled_ids), "doc_id", "semi")
    )


def _select_candidate_terms(grouped: DataFrame, sample: DataFrame) -> list[str]:
    def count_terms_by_batch(df: DataFrame) -> DataFrame:
        return df.select("text", "toxic").mapInArrow(
            _count_terms, "term string, toxic long, clean long"
        )

    counts = count_terms_by_batch(grouped.filter("NOT copied")).union(
        _count_terms_by_group(grouped.filter("copied"))
    )
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    candidates = totals.filter(
        f"toxic >= {MIN_TOXIC_DOCUMENTS} AND toxic > clean"
    ).select("term")
    return (
        candidates.join(count_terms_by_batch(sample.filter("toxic")), "term", "semi")
        .toArrow()["term"]
        .to_pylist()
    )


def _count_terms_by_group(copies: DataFrame) -> DataFrame:
    """Count terms like `_count_terms`, but emit one row per near-duplicate group, label and term."""
    vocabulary = map_texts(
        lambda text: list(_extract_vocabulary(text)), "array<string>", "text"
    )
    words = copies.select(
        "group", "toxic", F.explode(vocabulary).alias("word")
    ).distinct()
    stems_sql = "".join(
        f", if(length(word) > {n}, left(word, {n}) || '{STEM_WILDCARD}', NULL)"
        for n in STEM_LENGTHS
    )
    terms = (
        words.selectExpr("`group`", "toxic", f"explode(array(word{stems_sql})) AS term")
        .dropna()
        .distinct()
    )
    return terms.selectExpr("term", "bigint(toxic)", "bigint(NOT toxic)")


def _extract_vocabulary(text: str) -> set[str]:
    return set(re.findall(WORD_PATTERN, text.lower()))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the toxic and clean documents that contain each word and stem."""
    for batch in batches:
        for start, end in iter_bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), 2 * BATCH_BYTES
        ):
            rows = batch[start:end]
            vocabularies = [
                pa.array(_extract_vocabulary(text.as_py()), pa.string())
                for text in rows["text"]
            ]
            word_row_ids = np.repeat(
                np.arange(len(rows)), [len(words) for words in vocabularies]
            )
            words = pa.concat_arrays(vocabularies).dictionary_encode()
            is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)
            word_ids = words.indices.to_numpy()
            for word_forms in (
                words.dictionary,
                *(_extract_stems(words.dictionary, length) for length in STEM_LENGTHS),
            ):
                terms = word_forms.dictionary_encode(null_encoding="encode")
                pairs = np.sort(
                    terms.indices.to_numpy().astype(np.int64)[word_ids] * len(rows)
                    + word_row_ids
                )
                term_ids, row_ids = np.divmod(
                    pairs[np.diff(pairs, prepend=-1) != 0], len(rows)
                )
                counts = np.bincount(
                    2 * term_ids + is_toxic[row_ids],
                    minlength=2 * len(terms.dictionary),
                )
                clean_counts, toxic_counts = counts.reshape(-1, 2).T
                yield pa.record_batch(
                    {
                        "term": terms.dictionary,
                        "toxic": toxic_counts,
                        "clean": clean_counts,
                    }
                ).drop_null()


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's stem of the given length, or null if the word is not longer than `length`."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), STEM_WILDCARD, ""
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)
