"""End-to-end pipeline tests on synthetic documents, and empty-input tests for every query."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from batchgauge.llm import queries
from batchgauge.llm.tokens.merging import resolve_vocabulary_path
from batchgauge.session import materialize_as_parquet
from tests.llm.corpora import make_document_table, make_documents_df, generate_text


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, sample_corpus) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings", "conversations"):
        pq.write_table(
            pq.read_schema(f"{sample_corpus}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_changes_only_targeted_documents(spark, empty_corpus):
    long_text = generate_text(0, 30_000)
    passage = generate_text(1, 60)
    texts = {
        1: generate_text(2, 80),
        2: f"{generate_text(3, 40)}. You are a worthless idiot.",
        3: long_text,
        4: f"{long_text} postscript",
        5: f"first<{passage}>one",
        6: f"second[{passage}]two",
        7: "Mail jo@example.org now",
        8: None,
        9: "",
        None: "without an id",
    }
    docs_df = make_documents_df(spark, [*texts.values(), texts[1]], [*texts, 1])
    docs_df = docs_df.withColumns(
        {
            name: F.lit("extra")
            for name in ("row", "spans", "toxic", "count", "start", "a.b")
        }
    )
    expected_changes = [
        ([2], {}),
        ([4, 9], {}),
        ([], {5: "first<>one", 6: "second[]two"}),
        ([], {7: "Mail <EMAIL> now"}),
    ]

    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        result_df = materialize_as_parquet(stage(spark, docs_df, empty_corpus))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updated_texts
        rows = result_df.collect()
        assert (
            result_df.dtypes == docs_df.dtypes
            and {row.doc_id: row.text for row in rows} == texts
        )
        assert all(
            (row.n_chars or 0) == len(row.text or "") and set(row[5:]) == {"extra"}
            for row in rows
        )
        docs_df = result_df

    chunks_by_doc = defaultdict(dict)
    for sequence in materialize_as_parquet(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, empty_corpus)
    ).collect():
        assert len(sequence.input_ids) == 1024 and sequence.doc_ids == [
            segment.doc_id for segment in sequence.segments
        ]
        for segment in sequence.segments:
            chunks_by_doc[segment.doc_id][segment.start] = sequence.input_ids[
                segment.offset :
            ][: segment.length]
    tokens_by_doc = {
        doc_id: [token for start in sorted(chunks) for token in chunks[start]]
        for doc_id, chunks in chunks_by_doc.items()
    }
    decode = Tokenizer.from_file(
        str(resolve_vocabulary_path(queries.BYTE_VOCABULARY))
    ).decode
    assert {
        doc_id: decode(token_ids[:-1]) or None
        for doc_id, token_ids in tokens_by_doc.items()
    } == texts


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    pq.write_table(
        make_document_table(["one", "two", None]), tmp_path / "documents.parquet"
    )
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    calls = []

    def filter_documents(spark, docs_df, data_dir):
        calls.append("filtering")
        return docs_df.filter("doc_id > 0")

    def rewrite_documents(spark, docs_df, data_dir):
        calls.append("rewriting")
        error_expr = F.raise_error(F.concat_ws(" ", F.lit("stopped at"), "text")).cast(
            "string"
        )
        return docs_df.withColumn(
            "text", error_expr if calls.count("rewriting") == 1 else F.upper("text")
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("filtering", filter_documents), ("rewriting", rewrite_documents)],
    )
    with pytest.raises(Exception, match="stopped at"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    with pytest.raises(FileNotFoundError, match="rewriting"):
        corpus_pipeline.read_stage_result(spark, output_dir, "rewriting")

    for _ in range(2):
        assert sorted(
            row[:2]
            for row in corpus_pipeline.run(spark, input_dir, output_dir).collect()
        ) == [(1, "TWO"), (2, None)]
    assert calls == ["filtering", "rewriting", "rewriting"]
    assert {
        row.text
        for row in corpus_pipeline.read_stage_result(
            spark, output_dir, "filtering"
        ).collect()
    } == {"two", None}


def test_empty_tables_produce_empty_results(spark, empty_corpus):
    jobs = [
        corpus_pipeline.run,
        queries.document_shards,
        queries.personal_data_spans,
        queries.sentencepiece_round_trip,
        queries.toxicity_scores,
        queries.page_archive,
        queries.simhash_groups,
        queries.repeated_passages,
        queries.packed_sequences,
        queries.packed_conversations,
        queries.document_fingerprints,
        queries.nearest_embeddings,
        queries.borrowed_passages,
        queries.document_runs,
        queries.conversation_trie,
    ]
    with ThreadPoolExecutor(5) as pool:
        assert list(pool.map(lambda job: job(spark, empty_corpus).collect(), jobs)) == [
            []
        ] * len(jobs)
