"""Tests for tokenization against the reference `sentencepiece` and `tokenizers` libraries."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from batchgauge.llm.queries import (
    BYTE_VOCABULARY,
    PIECE_MODEL,
    sentencepiece_round_trip,
)
from batchgauge.llm.tokens import pieces
from batchgauge.llm.tokens.byte_level import ByteLevelTokenizer
from batchgauge.llm.tokens.merging import MergeRules, resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 .,'!<|>▁éßя日1a",
    "  ",
    "the",
    "ing",
    "'s",
    "'ll",
    "<|endoftext|>",
    "a" * 36,
]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)
TEXTS = st.lists(TEXT, min_size=1, max_size=8)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def piece_models():
    path = resolve_vocabulary_path(PIECE_MODEL)
    return pieces.SentencePieceModel(path), SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="module")
def byte_tokenizers():
    path = resolve_vocabulary_path(BYTE_VOCABULARY)
    return ByteLevelTokenizer(path), Tokenizer.from_file(str(path))


@HYPOTHESIS_SETTINGS
@given(TEXTS | st.just(EDGE_CASE_TEXTS[1:]))
def test_sentencepiece_encode_matches_reference(piece_models, texts):
    model, reference = piece_models
    assert model.encode(pa.array(texts), verify=False).to_pylist() == reference.encode(
        texts, add_eos=True
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 35, 259, 28705]) | st.integers(3, 400), max_size=9
        ),
        min_size=1,
    )
)
def test_sentencepiece_decode_matches_reference(piece_models, id_sequences):
    model, reference = piece_models
    with_bos_eos = [
        [reference.bos_id(), *ids, reference.eos_id()] for ids in id_sequences
    ]
    assert model.decode(
        pa.array(with_bos_eos, pa.list_(pa.int32()))
    ).to_pylist() == reference.decode(with_bos_eos)


@HYPOTHESIS_SETTINGS
@given(TEXTS | st.just(EDGE_CASE_TEXTS[1:]))
def test_byte_level_encode_matches_reference(byte_tokenizers, texts):
    tokenizer, reference = byte_tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_encode_raises_on_mismatch_with_reference(piece_models, monkeypatch):
    model, _ = piece_models
    monkeypatch.setattr(
        MergeRules,
        "apply",
        lambda _, symbols, offsets: pa.ListArray.from_arrays(offsets, symbols),
    )
    with pytest.raises(RuntimeError, match="differently"):
        model.encode(pa.array(["the"]))


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(resolve_vocabulary_path("word_bpe_49k.json"))


def test_round_trips_edge_case_and_long_texts(spark, piece_models):
    model, reference = piece_models
    texts = [*EDGE_CASE_TEXTS, "again", "again", generate_text(0, 20_000) * 33]
    encoded_df = make_documents_df(spark, texts).withColumn(
        "ids", pieces.encode("text", model)
    )
    rows = sorted(
        encoded_df.select(
            "doc_id", F.slice("ids", 1, 9), pieces.decode("ids", model)
        ).collect()
    )
    assert [row[2] for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert rows[0][1] == rows[1][1] == [reference.eos_id()]


def test_sample_corpus_matches_reference(spark, sample_corpus, piece_models):
    _, reference = piece_models
    expected = set()
    for row in read_sample_rows(sample_corpus):
        ids = reference.encode(row["text"], add_eos=True)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), reference.decode(ids))
        )
        expected.add((row["doc_id"], len(ids), *digests))
    assert set(sentencepiece_round_trip(spark, sample_corpus).collect()) == expected
