"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces,   three and a tab\t.\n\n",
    "ÄÖÜ ßtraße İstanbul ǅ é ﬁ naïve café  déjà  vu   x\u0085\ny",
    "日本語のテキスト 🙂👍🏽 \U0010ffff � ▁marked▁ ▁",
    "nul\x00byte <s> </s> <unk> <0x41> <|endoftext|> a<|endoftext|>b",
    "it's they're we'LL 'tis 12345 3.14 a,b;c:d!e?f...",
    "Привет, мир! αβγ δ",
    "a" * 700,
    "ab" * 300 + " " * 90 + "=" * 200,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of random words that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def make_document_table(
    texts: Sequence[str | None], ids: Sequence[int | None] | None = None
) -> pa.Table:
    """Build an Arrow table of documents. IDs default to the row index; some rows have a null language or source."""
    rows = [
        (
            doc_id,
            text,
            ["en", "de", None][i % 3],
            [None, "web"][i % 2],
            None if text is None else len(text),
        )
        for i, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a DataFrame of documents using `make_document_table`."""
    return spark.createDataFrame(make_document_table(texts, ids)).coalesce(3)


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
