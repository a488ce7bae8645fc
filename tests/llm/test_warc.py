"""Round-trip tests for WARC archives. The pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchgauge.llm.queries import page_archive
from batchgauge.llm.warc.archive import read_payload, write_archives
from batchgauge.llm.warc.index import build_capture_index
from batchgauge.llm.warc.loser_tree import merge_runs
from batchgauge.llm.warc.records import encode_record, read_records
from batchgauge.llm.warc.urls import url_key
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, read_sample_rows


def expected_records(pages: list[tuple[int | None, str | None]]) -> Counter:
    records = Counter()
    for page_id, html in pages:
        payload = (html or "").encode()
        first_id = min(
            (
                other_id
                for other_id, other_html in pages
                if other_html == html and other_id is not None
            ),
            default=page_id,
        )
        type_and_ref = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id != page_id
            else ("response", None)
        )
        records[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref
        ] += 1
    return records


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(value for run in runs for value in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://WWW.Example.com:443/A/?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://user@blog.example.org:8080", "org,example,blog:8080)/"),
        ("example.com/é x\r\n", "com,example)/%c3%a9%20x%0d%0a"),
        ("http://[broken", "[broken)/"),
        (None, "about:blank)/"),
    ],
)
def test_url_key_returns_canonical_surt(url, key):
    assert url_key(url) == key


def test_read_records_raises_on_truncated_record():
    record_bytes = encode_record({"WARC-Type": "resource"}, b"content")
    assert [record.block for record in read_records(io.BytesIO(record_bytes * 2))] == [
        b"content"
    ] * 2
    with pytest.raises(ValueError, match="cut short"):
        # Deliberately truncate the second record.
        list(read_records(io.BytesIO(record_bytes + record_bytes[:-5])))


def test_capture_index_merges_archives_in_url_and_timestamp_order(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 9,
        generate_text(0, 200_000),
    ]
    urls = [
        "http://hot.example/",
        "https://www.hot.example",
        None,
        "",
        "http://b.example/a\nb",
        "http://a.example/?q",
    ]
    pages = [
        (n - 20, urls[n % 6], bodies[n % 17], datetime(2022, 3, 13, 2, -n % 7))
        for n in range(120)
    ]
    pages += [
        pages[14],
        pages[31],
        (None, urls[0], bodies[14], None),
        (None, urls[0], "y" * 100, None),
    ]
    pages_df = spark.createDataFrame(
        pages, "page_id long, url string, html string, date timestamp_ntz"
    )
    name_collision_df = pages_df.withColumn("digest", F.lit(0))
    manifest = write_archives(
        name_collision_df, str(tmp_path / "a b"), F.col("date"), archive_bytes=3000
    )
    index_rows = (
        build_capture_index(manifest, range_size=9).orderBy("ordinal").collect()
    )

    records = [
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in index_rows
    ]
    assert Counter(records) == expected_records([(page[0], page[2]) for page in pages])
    sort_keys = [(row.url_key, row.timestamp, row.page_id or 0) for row in index_rows]
    epoch = datetime(1970, 1, 1)
    assert sort_keys == sorted(
        (url_key(url), f"{time or epoch:%Y%m%d%H%M%S}", n or 0)
        for n, url, _, time in pages
    )
    visit_counts = Counter()
    for ordinal, row in enumerate(index_rows):
        visit_counts[row.url_key] += 1
        assert (row.ordinal, row.visit) == (ordinal, visit_counts[row.url_key])
        if row.record_type == "response":
            assert (
                hashlib.sha256(read_payload(row.archive, row.offset)).hexdigest()
                == row.payload_digest
            )
    files = list(tmp_path.glob("a b/*.warc.gz"))
    assert len(files) > 10 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )


def test_sample_pages_match_reference(spark, sample_corpus):
    pages = [
        (row["page_id"], row["html"])
        for row in read_sample_rows(sample_corpus, "pages")
    ]
    assert Counter(
        row[:5] for row in page_archive(spark, sample_corpus).collect()
    ) == expected_records(pages)


def test_relative_path_resolves_consistently_for_archives_and_manifest(spark, tmp_path):
    relative_path = os.path.relpath(
        tmp_path / "my archives", spark._jvm.System.getProperty("user.dir")
    )
    pages_df = spark.createDataFrame(
        [(1, "http://example.org", "<p>")], "page_id long, url string, html string"
    )
    (capture,) = build_capture_index(write_archives(pages_df, relative_path)).collect()
    assert capture.archive.startswith(f"file:{tmp_path}/my archives/")
    assert read_payload(capture.archive, capture.offset) == b"<p>"


def test_hot_url_captures_are_spread_across_partitions(unaided, tmp_path):
    url_expr = "concat('http://example.org/', if(id % 2 = 0, 'hot', string(id))) AS url"
    pages_df = unaided.range(4000).selectExpr("id AS page_id", url_expr, "'' AS html")
    index_df = build_capture_index(
        write_archives(pages_df, str(tmp_path)), range_size=200
    )
    hot_rows = [
        row
        for row in index_df.withColumn("task", F.spark_partition_id()).collect()
        if row.url.endswith("hot")
    ]
    assert sorted(row.visit for row in hot_rows) == list(range(1, 2001))
    assert max(Counter(row.task for row in hot_rows).values()) < 1500
