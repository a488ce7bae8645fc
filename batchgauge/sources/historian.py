"""Fetch time slices from a plant historian in parallel and append each response to the landing table."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from http.client import HTTPException
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from batchgauge.functions.clock import (
    epoch_second,
    format_historian_time,
    from_epoch_second,
)
from batchgauge.functions.sql import named_columns, text
from batchgauge.operators.line_starts import LineStarts, prune_slices
from batchgauge.operators.ordered import number_rows
from batchgauge.schemas import TABLE_SCHEMAS
from batchgauge.session import prepare_lookup_table, materialize_with_metrics
from batchgauge.settings import DEFAULT_RESUME
from batchgauge.sources.payloads import (
    IS_DOCUMENT,
    PAYLOAD_HEADER,
    SLICE_LENGTH,
    parse_json_documents,
)
from batchgauge.sources.slices import BY_SLICE, SLICE_ORDER, SliceTable
from batchgauge.sources.table import Table

SLICE_KEYS = ("line_code", "slice_start", "slice_end")

# Called on executors with a line code, its tags and a slice's inclusive bounds as strings; returns the response body.
Source = Callable[[str, Sequence[str], str, str], str]


class FetchError(RuntimeError):
    """Raised when every attempt to fetch a slice has failed."""


@dataclass(frozen=True)
class FetchSettings:
    """Retry, concurrency and commit settings for historian requests.

    Attributes:
        attempts: Maximum number of requests per slice.
        pause: Delay between attempts.
        transport_errors: Retryable exception types. Any other exception fails the task.
        connections: Maximum number of concurrent requests.
        slices_per_commit: Number of slices committed together; a crash loses at most this much work.
        plant_zone: Time zone in which `fetched_at` is recorded.
    """

    attempts: int = 3
    pause: timedelta = timedelta(seconds=3)
    transport_errors: tuple[type[Exception], ...] = (OSError, HTTPException)
    connections: int = 8
    slices_per_commit: int = 10_000
    plant_zone: str = DEFAULT_RESUME.plant_zone


DEFAULT_FETCH = FetchSettings()


def http_source(
    url_template: str,
    headers: Mapping[str, str] | None = None,
    timeout_seconds: float = 30,
) -> Source:
    """Create a source that queries the historian with HTTP GET requests.

    The template may use `{line}`, `{tags}`, `{start}` and `{end}`. Tags are comma-separated. An HTTP error status is
    treated as a transport error and retried.
    """

    def send_request(line_code: str, tags: Sequence[str], start: str, end: str) -> str:
        url_params = {
            "line": line_code,
            "tags": ",".join(tags),
            "start": start,
            "end": end,
        }
        url = url_template.format(
            **{name: quote(value, safe=",") for name, value in url_params.items()}
        )
        with urlopen(
            Request(url, headers=dict(headers or {})), timeout=timeout_seconds
        ) as response:
            return response.read().decode(errors="replace")

    return send_request


def plan_slices(ranges: DataFrame, length: timedelta = SLICE_LENGTH) -> DataFrame:
    """Split each `line_code`'s `range_start` to `range_end` into non-overlapping slices. All bounds are inclusive."""
    step = int(length.total_seconds())
    starts_expr = (
        f"sequence({epoch_second('range_start')}, {epoch_second('range_end')}, {step})"
    )
    return (
        ranges.filter("range_start <= range_end")
        .select("*", *named_columns(second=f"explode({starts_expr})"))
        .select(
            "line_code",
            *named_columns(
                slice_start=from_epoch_second("second"),
                slice_end=f"least(range_end, {from_epoch_second(f'second + {step - 1}')})",
                start_text=format_historian_time("slice_start"),
                end_text=format_historian_time("slice_end"),
            ),
        )
    )


def open_landing_table(spark: SparkSession, output_dir: str) -> Table:
    """Open the table of raw responses, partitioned by slice date and line.

    It has the `tag_payloads` columns plus a `usable` flag.
    """
    return SliceTable(spark, f"{output_dir}/tag_payloads", BY_SLICE, SLICE_ORDER)


def ingest_slices(
    slices: DataFrame,
    tags: DataFrame,
    source: Source,
    landing: Table,
    settings: FetchSettings = DEFAULT_FETCH,
) -> DataFrame:
    """Fetch the slices from `plan_slices` that lack a usable response, and return the latest payload per planned slice.

    The landing table is append-only. An unusable response, such as an error page, is stored but refetched on the next
    run. A truncated slice is also refetched, because its bounds differ. If a slice exhausts its retries, the rest of
    its batch is committed before raising, so a restart resumes from there. Data before a line's first slice is not read.
    """
    line_starts = (
        slices.groupBy("line_code")
        .agg(*named_columns(second=epoch_second("min(slice_start)")))
        .collect()
    )
    since = LineStarts(dict(line_starts)).first_date()
    start_by_line = {text(code): start for code, start in line_starts}
    missing = slices
    last_landed_id = landing.notes.get("last_payload_id", 0)
    if landing.exists:
        missing = slices.join(
            prune_slices(landing.scan(since), start_by_line).filter("usable"),
            list(SLICE_KEYS),
            "left_anti",
        )
        if "last_payload_id" not in landing.notes:
            (last_landed_id,) = (
                landing.read().selectExpr("coalesce(max(payload_id), 0)").first()
            )
    tags_by_line = tags.groupBy("line_code").agg(
        *named_columns(tags="sort_array(collect_list(tag))")
    )
    pending = number_rows(
        missing.join(tags_by_line, "line_code"),
        ["slice_start", "line_code"],
        "slice_no",
    )
    pending = pending.selectExpr("*", f"slice_no + {last_landed_id} AS payload_id")

    # The first run always commits, even with no slices, so that the table is created.
    pending_count = max(pending.count(), 0 if landing.exists else 1)
    for last_id in range(
        last_landed_id, last_landed_id + pending_count, settings.slices_per_commit
    ):
        requests = pending.filter(
            f"payload_id > {last_id} AND payload_id <= {last_id + settings.slices_per_commit}"
        )
        _append_responses(
            _fetch_slices(requests, source, settings),
            landing,
            last_id,
            settings.plant_zone,
        )

    landed = prune_slices(landing.scan(since), start_by_line)
    latest_per_slice = (
        landed.join(slices, list(SLICE_KEYS), "left_semi")
        .groupBy(*SLICE_KEYS)
        .agg(*named_columns(payload_id="max(payload_id)"))
    )
    latest_ids = prepare_lookup_table(latest_per_slice.select("payload_id"))
    return landed.join(latest_ids, "payload_id", "left_semi").select(
        *TABLE_SCHEMAS["tag_payloads"]
    )


def summarize_ingested_slices(slices: DataFrame, landed: DataFrame) -> DataFrame:
    """Return each planned slice that was ingested, with its counts of entries and non-empty tags."""
    sizes_expr = "transform(map_values(from_json(payload, 'Result map<string, map<string, string>>').Result), m -> size(m))"
    return (
        landed.select(*SLICE_KEYS, *named_columns(sizes=sizes_expr))
        .join(slices, list(SLICE_KEYS))
        .select(
            *slices.columns,
            *named_columns(
                tag_count="CAST(size(filter(sizes, n -> n > 0)) AS BIGINT)",
                entry_count="aggregate(sizes, 0L, (total, n) -> total + n)",
            ),
        )
    )


def _append_responses(
    responses: DataFrame, landing: Table, last_id: int, plant_zone: str
) -> None:
    """Append the responses received, then raise `FetchError` if any request failed.

    The maximum payload ID is stored in the commit metadata so that later runs avoid a table scan.
    """
    max_id_expr = f"coalesce(max(if(error IS NULL, payload_id, NULL)), {last_id})"
    responses, (error_message, last_id) = materialize_with_metrics(
        responses, "min(error)", max_id_expr
    )
    now = from_epoch_second(
        epoch_second(f"convert_timezone({text(plant_zone)}, localtimestamp())")
    )
    parsed = parse_json_documents(responses.filter("error IS NULL"))
    rows = parsed.select(
        *PAYLOAD_HEADER,
        *named_columns(fetched_at=now, payload="payload", usable=IS_DOCUMENT),
    )
    landing.append(rows, last_payload_id=last_id)
    if error_message is not None:
        raise FetchError(error_message)


def _fetch_slices(
    requests: DataFrame, source: Source, settings: FetchSettings
) -> DataFrame:
    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, request in enumerate(batch.to_pylist()):
                payload, error = _fetch_with_retries(request, source, settings)
                header = batch.slice(row_index, 1).select(PAYLOAD_HEADER)
                with_payload = header.append_column(
                    "payload", pa.array([payload], pa.string())
                )
                yield with_payload.append_column(
                    "error", pa.array([error], pa.string())
                )

    header_ddl = ", ".join(
        f"{column} {TABLE_SCHEMAS['tag_payloads'][column]}" for column in PAYLOAD_HEADER
    )
    repartitioned = requests.repartition(settings.connections, "payload_id")
    return repartitioned.mapInArrow(
        fetch_partition, f"{header_ddl}, payload string, error string"
    )


def _fetch_with_retries(
    request: dict, source: Source, settings: FetchSettings
) -> tuple[str | None, str | None]:
    """Return `(response, None)` on success, or `(None, message)` describing the last error if every attempt fails."""
    line_code = request["line_code"]
    start = request["start_text"]
    end = request["end_text"]
    last_error = None
    for attempt in range(settings.attempts):
        if attempt:
            time.sleep(settings.pause.total_seconds())
        try:
            return source(line_code, request["tags"], start, end), None
        except settings.transport_errors as error:
            last_error = error
    return (
        None,
        f"Line {line_code}, {start} to {end}: {settings.attempts} attempts failed, the last with {last_error!r}",
    )
