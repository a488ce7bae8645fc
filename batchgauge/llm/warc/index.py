"""Index all captures in a set of archives by URL key and timestamp, using an external merge sort.

Each archive is read, sorted independently and materialized as a run. All runs are then range-partitioned on the same
boundaries, and one task per range merges its slices with a loser tree. A URL with many captures can span several ranges.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchgauge.functions.sql import named_columns
from batchgauge.llm.joins import skew_join
from batchgauge.llm.ordering import bucket_index, collect_sorted_literal
from batchgauge.llm.warc.loser_tree import merge_runs
from batchgauge.llm.warc.records import (
    WarcRecord,
    resolve_file_system,
    read_records,
    split_message,
)
from batchgauge.llm.warc.urls import url_key
from batchgauge.session import SHUFFLE_PARTITIONS, materialize_as_parquet

CAPTURE_SCHEMA = (
    "url_key string, timestamp string, url string, page_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, offset long, size long"
)

MAX_RANGES = 2**16

_SORTED_RUN_SCHEMA = f"{CAPTURE_SCHEMA}, sort_key string, position long"
_SAMPLES_PER_RANGE = 16


def build_capture_index(manifest: DataFrame, range_size: int = 2**15) -> DataFrame:
    """Index every `archive` in a manifest, returning one row per response or revisit with the `CAPTURE_SCHEMA` columns.

    `ordinal` is the 0-based global position by URL key, timestamp and page id (nulls first), and `visit` is the 1-based
    position within a URL key. Payload sizes and digests describe the full payload, even for revisits. A corrupt record
    or a payload digest mismatch raises an error. An empty manifest produces an empty index.

    Each task merges about `range_size` captures, or more if the number of ranges would exceed `MAX_RANGES`.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SORTED_RUN_SCHEMA))

    def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    _read_sorted_run(archive), arrow_schema
                )

    num_partitions = int(manifest.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    archives = (
        manifest.select("archive").repartition(num_partitions, "archive").distinct()
    )
    bucketed = _assign_ranges(
        materialize_as_parquet(archives.mapInArrow(read_runs, _SORTED_RUN_SCHEMA)),
        range_size,
    )
    merged = materialize_as_parquet(
        bucketed.groupBy("range")
        .applyInArrow(_merge_range, bucketed.schema)
        .drop("sort_key")
    )

    # There is one row per range, so the single-partition window and the broadcast are bounded by MAX_RANGES.
    range_offset = F.sum("count").over(
        Window.partitionBy(F.lit(0)).orderBy("range")
    ) - F.col("count")
    offsets = (
        merged.groupBy("range").count().select("range", range_offset.alias("earlier"))
    )
    index = merged.join(F.broadcast(offsets), "range").withColumn(
        "ordinal", F.col("earlier") + F.col("position")
    )
    url_stats = materialize_as_parquet(
        index.groupBy("url_key").agg(
            *named_columns(opening="min(ordinal)", visits="count(*)")
        )
    )
    visits = skew_join(index, url_stats, "url_key", "visits").withColumn(
        "visit", F.expr("ordinal - opening + 1")
    )
    return visits.drop("range", "earlier", "position", "opening")


def _read_sorted_run(archive: str) -> list[dict]:
    fs, path = resolve_file_system(archive)
    with fs.open_input_file(path) as stream:
        records = (
            record
            for record in read_records(stream)
            if record.fields["warc-type"] in ("response", "revisit")
        )
        run = sorted(
            (_parse_capture(record, archive) for record in records),
            key=lambda capture: capture["sort_key"],
        )
    for position, capture in enumerate(run):
        capture["position"] = position
    return run


def _parse_capture(record: WarcRecord, archive: str) -> dict:
    fields = record.fields
    _, http_headers, payload = split_message(record.block)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    size = _parse_optional_int(http_headers.get("content-length"))
    if fields["warc-type"] == "response":
        expected_digest = digest
        digest = hashlib.sha256(payload).hexdigest()
        size = len(payload)
        if (
            algorithm == "sha256"
            and len(expected_digest) == len(digest)
            and expected_digest.lower() != digest
        ):
            raise ValueError(
                f"The payload at byte {record.offset} of {archive} does not match its digest"
            )

    url = fields["warc-target-uri"]
    page_id = _parse_optional_int(fields.get("page-id"))
    key = url_key(url)
    timestamp = re.sub(r"\D", "", fields["warc-date"])[:14]
    sortable_id = "" if page_id is None else f"{page_id + 2**63:016x}"
    return {
        "url_key": key,
        "timestamp": timestamp,
        "url": url,
        "page_id": page_id,
        "record_type": fields["warc-type"],
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "archive": archive,
        "offset": record.offset,
        "size": record.size,
        "sort_key": f"{key} {timestamp} {sortable_id} {record.offset:x} {archive.rpartition('/')[2]}",
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _assign_ranges(runs: DataFrame, range_size: int) -> DataFrame:
    """Assign each capture a `range`, estimating boundaries from about `_SAMPLES_PER_RANGE` sampled keys per range."""
    num_captures = runs.count()
    num_ranges = min(MAX_RANGES, max(1, ceil(num_captures / range_size)))
    stride = max(1, num_captures // (num_ranges * _SAMPLES_PER_RANGE))
    sample = runs.select("sort_key").where(
        F.pmod(F.xxhash64("sort_key"), F.lit(stride)) == 0
    )
    tiles = sample.withColumn(
        "tile",
        F.ntile(num_ranges).over(Window.partitionBy(F.lit(0)).orderBy("sort_key")),
    )
    boundaries = (
        tiles.where("tile > 1").groupBy("tile").agg(F.min("sort_key")).drop("tile")
    )
    return runs.withColumn(
        "range",
        bucket_index(F.col("sort_key"), collect_sorted_literal(boundaries), num_ranges),
    )


def _merge_range(slices: pa.Table) -> pa.Table:
    """Restore the sort order of each run's slice, merge the slices, and set `position` to the merged row index."""
    slices = slices.sort_by([("archive", "ascending"), ("position", "ascending")])
    run_ids = slices["archive"].combine_chunks().dictionary_encode().indices.to_numpy()
    bounds = np.flatnonzero(np.diff(run_ids, prepend=-1, append=-1)).tolist()
    keys = slices["sort_key"].to_pylist()
    indices = [
        i
        for _, i in merge_runs(
            zip(keys[start:end], count(start)) for start, end in pairwise(bounds)
        )
    ]
    return slices.take(indices).set_column(
        slices.column_names.index("position"), "position", [np.arange(len(indices))]
    )
