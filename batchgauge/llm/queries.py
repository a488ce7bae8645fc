"""Queries that run the corpus operators on the tables in a data directory, reducing large outputs to digests.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `pages` (page_id, url,
html), `embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgauge.llm import packing, sharding, simhash, sketches
from batchgauge.llm.neighbours.search import find_nearest_neighbours
from batchgauge.llm.ordering import with_next_text
from batchgauge.llm.periodic.runs import periodic_runs
from batchgauge.llm.pii import detection
from batchgauge.llm.pii.patterns import CERTAIN_KINDS
from batchgauge.llm.substrings.dedup import with_duplicate_spans
from batchgauge.llm.suffixes import repeats
from batchgauge.llm.tokens import pieces
from batchgauge.llm.tokens.byte_level import ByteLevelTokenizer
from batchgauge.llm.tokens.merging import resolve_vocabulary_path
from batchgauge.llm.toxicity import scoring
from batchgauge.llm.trie import Trie, build_prefix_trie
from batchgauge.llm.warc.archive import write_archives
from batchgauge.llm.warc.index import build_capture_index
from batchgauge.operators.ordered import Series, lag_value, scan
from batchgauge.session import resolve_output_dir
from batchgauge.sources.plant import table_path

NUM_SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
INSTRUCTION_LIMITS = packing.SequenceLimits(tokens=1024, segments=4, loss_tokens=896)
LABEL_FOLDS = 5
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5

# Bucket consecutive turn numbers so that one task processes each range. Null turns sort first.
_TURN_RANGE = f"coalesce(shiftright(turn, 10), {-(2**62)}L)"


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(folder, name))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot along a Hilbert curve over language, source and length.

    `law` is always `rows`: shard sizes differ by at most one document. `grown_shard` is null because it only applies
    to key-based sharding.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        *SHARD_DIMENSIONS,
    )
    return sharding.assign_shards(
        metadata_df, SHARD_DIMENSIONS, NUM_SHARDS, ties=("text_crc32", "doc_id")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of those marked certain."""
    documents_df = read_corpus_table(spark, data_dir)
    spans = detection.detect_pii_spans("text", detection.train_classifier(documents_df))
    spans_df = documents_df.select("doc_id", spans.alias("spans")).withColumn(
        "base", F.expr("filter(spans, s -> s.certain)")
    )
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in CERTAIN_KINDS
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model = pieces.SentencePieceModel(
        resolve_vocabulary_path(PIECE_MODEL, tokenizer_dir)
    )
    tokenized_df = read_corpus_table(spark, data_dir).select(
        "doc_id", pieces.encode_and_decode("text", model).alias("coded")
    )
    return tokenized_df.selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(array_join(CAST(coded.ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. `held_out` marks the fifth of the documents reserved for evaluation."""
    documents_df = read_corpus_table(spark, data_dir)
    score = scoring.score_toxicity(
        "text", train_toxicity_lexicon(documents_df, data_dir)
    )["score"]
    scored_df = documents_df.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and return the capture index built by reading them back."""
    manifest = write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        resolve_output_dir(spark, output_dir),
    )
    return build_capture_index(manifest).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "ordinal",
        "visit",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (four-word shingles) and near-duplicate group (Hamming distance up to four)."""
    groups_df = simhash.find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated passages of at least 200 bytes, and hash the remaining text."""
    return repeats.find_repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in 1,024-token training sequences, with the CRC-32 of its token ids."""
    chunks_df = tokenize_documents(
        read_corpus_table(spark, data_dir), tokenizer_dir
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "example_tokens AS doc_tokens",
        "loss_tokens",
    )
    return packing.assign_sequences(chunks_df).drop("loss_tokens")


def packed_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack assistant turns into instruction-tuning sequences, using the previous turn as a loss-masked prompt."""
    turns_df = read_corpus_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    turn_series = Series(["conv_id"], ["turn", "role", "text"], _TURN_RANGE)
    examples_df = scan(
        turns_df.fillna("", ["role", "text"]), turn_series, prompt=lag_value("text")
    ).filter("role = 'assistant'")
    tokenizer = ByteLevelTokenizer(
        resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    chunks = F.inline(
        packing.tokenize_example(
            "prompt", "text", tokenizer, END_ID, INSTRUCTION_LIMITS
        )
    )
    return packing.pack_sequences(
        examples_df.select("conv_id", "turn", chunks), INSTRUCTION_LIMITS, END_ID
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its estimated containment in the next document."""
    compared_df = sketches.compare_texts(
        with_next_text(read_corpus_table(spark, data_dir)), "text", next="next_text"
    )
    return compared_df.select("doc_id", "fingerprint", "near_next")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every fiftieth vector."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df,
        vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        NUM_NEIGHBOURS,
    )


def borrowed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word passages found in an earlier document, and hash the remaining text."""
    return with_duplicate_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the periodic runs (consecutive repeats) in each document."""
    return describe_runs(read_corpus_table(spark, data_dir))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, with its conversation count and the tokens saved by sharing it."""
    return describe_trie(
        build_prefix_trie(read_corpus_table(spark, data_dir, "conversations"))
    )


def describe_runs(documents_df: DataFrame) -> DataFrame:
    """Return each document's run count, longest run (first on ties), and digests of the runs and collapsed text."""
    runs_df = documents_df.select(
        "doc_id", periodic_runs("text").alias("found")
    ).select("doc_id", "found.*")
    longest_run = F.expr(
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    run_lines_sql = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    return runs_df.withColumn("longest", longest_run).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(kept, 256) AS collapsed_sha256",
    )


def describe_trie(trie: Trie) -> DataFrame:
    """Summarise each trie node, keyed by its minimum conversation id and its depth.

    Includes a digest of the ids of the conversations that end at the node. Each byte counts as one token.
    """
    parts_df = trie.ends.repartition("node").sortWithinPartitions("node", "part")
    id_lists_df = parts_df.selectExpr(
        "node", "binary(array_join(CAST(conv_ids AS array<string>), ',')) AS ids"
    )
    return trie.nodes.join(
        id_lists_df.mapInArrow(_digest_lists, "node binary, digest string"),
        "node",
        "left",
    ).selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes AS saved_tokens",
        "coalesce(digest, sha2('', 256)) AS ends_sha256",
    )


def train_toxicity_lexicon(documents_df: DataFrame, data_dir: str) -> scoring.Lexicon:
    """Train a toxicity lexicon on the given documents, excluding held-out labels."""
    labels_df = read_corpus_table(documents_df.sparkSession, data_dir, "labels")
    return scoring.learn_lexicon(documents_df, labels_df.filter(~_is_held_out()))


def tokenize_documents(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into training example chunks in which every token contributes to the loss."""
    tokenizer = ByteLevelTokenizer(
        resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return documents_df.select(
        "doc_id",
        F.inline(packing.tokenize_example(F.lit(""), "text", tokenizer, END_ID)),
    )


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the SHA-256 of each node's comma-joined parts, streaming them because a hash cannot span tasks."""

    def hash_parts(parts: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(parts)[1])
        for _, ids in parts:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        {"node": node, "digest": hash_parts(parts)}
        for node, parts in groupby(rows, itemgetter(0))
    )
    return map(pa.RecordBatch.from_pylist, batched(digests, 10_000))


def _is_held_out() -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS).eqNullSafe(0)
