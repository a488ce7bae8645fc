"""Pipeline that turns raw documents into packed training sequences. Part of `batchgauge.llm`.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including any extra ones. Null text is treated as empty, long text is not truncated, and
every stage accepts an empty table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgauge.llm import queries
from batchgauge.llm.packing import pack_sequences
from batchgauge.llm.pii.detection import redact, train_classifier
from batchgauge.llm.simhash import drop_near_duplicates
from batchgauge.llm.suffixes.repeats import remove_repeats
from batchgauge.llm.toxicity.scoring import drop_toxic
from batchgauge.session import resolve_output_dir
from batchgauge.sources.folder import Folder


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scored as toxic, using a lexicon trained on the labels in `sf_dir`."""
    return drop_toxic(docs, queries.train_toxicity_lexicon(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster. Duplicate rows share a cluster, as do all texts with no words."""
    return drop_near_duplicates(docs, max_distance=4, shingle_words=4)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop documents that contain nothing else."""
    return _update_char_counts(remove_repeats(docs))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII by replacing it with entity type tags. No documents are dropped."""
    return _update_char_counts(
        docs.withColumn("text", redact("text", train_classifier(docs)))
    )


def packed_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per sequence: `input_ids` padded to 1,024, `segments` and `doc_ids`."""
    sequences = pack_sequences(queries.tokenize_documents(docs), pad_id=queries.END_ID)
    return sequences.withColumn("doc_ids", F.col("segments.doc_id"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("pii", without_personal_data),
    ("packing", packed_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage's output is written as Parquet and read by the next.

    Args:
        output_dir: Directory for stage outputs, which `read_stage_result` can load. Defaults to a new subdirectory of
            the shared directory. Reusing it resumes after the last completed stage, so use a new one if the input changes.
    """
    output_path = resolve_output_dir(spark, output_dir)
    folder = Folder(spark, output_path)
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if not folder.exists(_success_marker_name(name)):
            # Write each attempt to its own directory so partial output from an interrupted run is never read.
            attempt_dir = f"{name}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{attempt_dir}")
            folder.publish_text(_success_marker_name(name), attempt_dir)
        docs = read_stage_result(spark, output_path, name)
    return docs


def read_stage_result(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a stage's output from `run`, raising if it has not completed. The `pii` output is the cleaned corpus."""
    folder = Folder(spark, output_dir)
    if not folder.exists(_success_marker_name(name)):
        raise FileNotFoundError(f"No stage {name} has finished in {output_dir}")
    return spark.read.parquet(
        f"{output_dir}/{folder.read_text(_success_marker_name(name))}"
    )


def _success_marker_name(name: str) -> str:
    """Return the relative path of the marker file that points to a stage's successful attempt."""
    return f"{name}/finished"


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text`, keeping the existing count where `text` is null."""
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )
