"""Write web pages as WARC files with deduplicated payloads."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgauge.llm.udfs import sanitize_text
from batchgauge.llm.warc.records import (
    encode_record,
    resolve_file_system,
    read_records,
    split_message,
)
from batchgauge.llm.warc.urls import sanitize_url
from batchgauge.session import prepare_lookup_table
from batchgauge.sources.folder import Folder

MANIFEST_SCHEMA = "archive string, records long, bytes long"

# WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROWS_PER_SLICE = 256


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**26,
) -> DataFrame:
    """Write one WARC record per row (`page_id`, `url`, `html`) to a new directory and return its `manifest` table.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a
    response record and the others as revisit records. A null html becomes an empty payload, a null url becomes
    `about:blank`, and a page with a null id is never a revisit target. Duplicate rows each get a record, and extra
    columns are ignored. Empty input produces an empty manifest.

    Each task attempt writes its own files, and only completed files are listed in the manifest. Always read archives
    through the manifest, because a lost executor may leave partial files behind.

    Args:
        output_dir: Resolved like any Spark path. The manifest stores full URIs, which PyArrow must be able to open.
        fetched_at: Fetch time of each page, as a timezone-naive UTC timestamp. Falls back to `UNKNOWN_DATE`.
        archive_bytes: File size at which the writer rolls over to a new archive.
    """
    output_dir = Folder(pages.sparkSession, output_dir).uri
    timestamp = (
        (F.lit(None) if fetched_at is None else fetched_at)
        .cast("timestamp_ntz")
        .cast("string")
    )
    warc_date = F.concat(
        F.substring(timestamp, 1, 10),
        F.lit("T"),
        F.substring(timestamp, 12, 8),
        F.lit("Z"),
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        F.coalesce(warc_date, F.lit(UNKNOWN_DATE)).alias("date"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    original = F.min(
        F.when(F.isnotnull("page_id"), F.struct("page_id", "url", "date"))
    ).alias("first")
    by_digest = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = (
        by_digest.agg(original, F.count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = map(_encode_page_record, _iter_rows(batches))
        for first_record in records:
            archive = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            fs, path = resolve_file_system(archive)
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(
                path, compression=None, buffer_size=2**20
            ) as stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    record_count += 1
                    if (size := stream.tell()) >= archive_bytes:
                        break
            yield pa.record_batch(
                {"archive": [archive], "records": [record_count], "bytes": [size]}
            )

    manifest = captures.join(
        prepare_lookup_table(duplicates), "digest", "left"
    ).mapInArrow(write_partition, MANIFEST_SCHEMA)
    manifest.write.parquet(f"{output_dir}/manifest")
    return pages.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(
        f"{output_dir}/manifest"
    )


def read_payload(archive: str, offset: int) -> bytes:
    """Read the response payload at a byte offset from the capture index, without scanning the rest of the file."""
    fs, path = resolve_file_system(archive)
    with fs.open_input_file(path) as stream:
        stream.seek(offset)
        return split_message(next(read_records(stream)).block)[2]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _encode_page_record(page: dict) -> bytes:
    digest, original = page["digest"], page["first"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": sanitize_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": sanitize_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    return encode_record(
        fields,
        _HTTP_HEADER_TEMPLATE % len(page["payload"])
        + (b"" if is_revisit else page["payload"]),
    )


def _make_record_id(page: dict, digest: str) -> str:
    name = f"{page['url']} {page['date']} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
