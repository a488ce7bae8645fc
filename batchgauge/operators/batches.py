"""Split sensor history into batches, attach their targets and trim their edges.

A batch is a consecutive run of one spec at one station, and its length is unbounded. The unit of work is therefore
the segment: the part of a batch that falls within one day, stored as one row with an array of that day's samples.
A segment has at most one sample per bucket of the day, so no row, window or join key grows with a line's history,
and downstream shuffles move a small number of compact rows. Only a day's first and last segments can belong to a
multi-day batch, so cross-segment context is computed with a window over two small summary rows per day.

Segment columns:
    line_id, station, batch, spec: The batch, numbered from 1 per line and station.
    block, first_second, last_second: The segment's day and the time range of its sensor rows, including idle rows.
    samples: Structs of `second` and the sampled values, in time order.
    samples_before, batch_samples: The number of samples in preceding segments and in the whole batch.
    next_sample: The first sample after this segment in the same batch.
    records, records_before, inherited: Inputs to `effective_target_expr`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.clock import MINUTE
from batchgauge.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    ROWS_UNBOUNDED,
    case_when,
    named_columns,
    over,
    record,
)
from batchgauge.operators.cells import sensor_cells, get_stations
from batchgauge.operators.presence import first_offset
from batchgauge.operators.timeline import (
    STATION_KEY,
    STATION_DAY_KEY,
    build_anchored_timeline,
    aggregate_daily_runs,
    number_daily_runs,
    build_spec_timeline,
)
from batchgauge.schemas import FLAGS, MEASUREMENTS, SPEEDS
from batchgauge.session import prepare_lookup_table, materialize
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

BATCH_KEY = (*STATION_KEY, "batch")
SEGMENT_KEY = (*STATION_KEY, "first_second")


def build_spec_segments(
    cells: DataFrame, settings: ReportSettings = DEFAULT_REPORT, frame_rows: int = 0
) -> DataFrame:
    """Build segments without samples or batch numbers from the output of `build_spec_cells`.

    Each day is processed independently. Tasks are sized by `frame_rows`, the number of underlying sensor rows.
    """
    return aggregate_daily_runs(
        number_daily_runs(build_spec_timeline(cells, settings, frame_rows))
    )


def number_batches(segments: DataFrame) -> DataFrame:
    """Add `batch` to stored or materialized `build_spec_segments` output: specs A, A, B, A become 1, 1, 2, 3."""
    offsets = (
        _get_day_boundary_segments(segments)
        .filter("run = 1")
        .select(*STATION_DAY_KEY, *named_columns(batches_before="batch - 1"))
    )
    return segments.join(offsets, list(STATION_DAY_KEY), "left").selectExpr(
        "*", "batches_before + run AS batch"
    )


def build_sampled_segments(
    cells: DataFrame,
    records: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT,
    keep_idle: bool = False,
    frame_rows: int = 0,
) -> DataFrame:
    """Build segments from the output of `sensor_cells`, sampling the first row of each bucket.

    A bucket whose first row is idle is skipped, unless `keep_idle` retains it with `running` set to false. Tasks are
    sized by `frame_rows`, the number of underlying sensor rows.
    """
    columns = cells.columns
    stations = get_stations(cells)
    station_fields = [
        name
        for name in (*MEASUREMENTS, "running")
        if any(f"{station}_{name}" in columns for station in stations)
    ]

    def station_samples_expr(station: str) -> str:
        fields = {
            name: f"c.{station}_{name}" if f"{station}_{name}" in columns else "NULL"
            for name in station_fields
        }
        fields |= {name: f"c.{name}" for name in SPEEDS if name in columns}
        fields |= {
            name: _moment_or_cell_expr(name, f"c.{name}")
            for name in FLAGS
            if name in columns
        }
        cells_expr = (
            "cells" if keep_idle else f"filter(cells, c -> {fields.pop('running')})"
        )
        return _sample_array_expr(cells_expr, fields)

    # Spark interprets lambdas, so branch on the station once per timeline row rather than for every cell value.
    samples_expr = case_when(
        "station", {station: station_samples_expr(station) for station in stations}
    )
    timeline = build_anchored_timeline(
        cells, records, settings, settings.bucket_seconds, frame_rows
    )
    return _build_segments(
        timeline, f"CASE WHEN NOT before.bucket <=> bucket THEN {samples_expr} END"
    )


def build_target_segments(
    cells: DataFrame, records: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Build segments from `build_spec_cells` output, with samples whose `seconds` bitmasks cover every sensor row."""
    seconds_mask = _moment_or_cell_expr(
        "seconds", f"shiftright(c.seconds, {first_offset('c.seconds')})"
    )
    return _build_segments(
        build_anchored_timeline(cells, records, settings, MINUTE),
        _sample_array_expr("cells", {"seconds": seconds_mask}),
    )


def drop_idle(segments: DataFrame) -> DataFrame:
    """Drop the idle samples retained by `build_sampled_segments` and flag samples that directly precede a stop."""
    stops_next = "coalesce(get(samples, i + 1), next_sample).running <=> false"
    sample_struct = record(
        **{name: f"s.{name}" for name in get_sample_fields(segments)},
        stops_next=stops_next,
    )
    flagged = segments.withColumn(
        "running",
        F.expr(
            f"filter(transform(samples, (s, i) -> {sample_struct}), s -> s.running)"
        ),
    )
    link_struct = record(
        samples_before=f"sum(sample_count) {over(BATCH_KEY, ['block'], ROWS_BEFORE_CURRENT)}",
        batch_samples=f"sum(sample_count) {over(BATCH_KEY, ['block'], ROWS_UNBOUNDED)}",
        next_sample=f"lead(first_sample) IGNORE NULLS {over(BATCH_KEY, ['block'])}",
    )
    multi_day_links = (
        flagged.filter("batch_samples > size(samples)")
        .select(
            *SEGMENT_KEY,
            "batch",
            "block",
            *named_columns(
                sample_count="size(running)", first_sample="get(running, 0)"
            ),
        )
        .select(*SEGMENT_KEY, *named_columns(link=link_struct))
    )
    column_overrides = {
        "samples": "running",
        "samples_before": "coalesce(link.samples_before, 0)",
        "batch_samples": "coalesce(link.batch_samples, size(running))",
        "next_sample": "link.next_sample",
    }
    linked = flagged.join(
        prepare_lookup_table(multi_day_links), list(SEGMENT_KEY), "left"
    )
    return linked.select(
        *named_columns(
            **{
                column: column_overrides.get(column, column)
                for column in segments.columns
            }
        )
    )


def trim_edges(segments: DataFrame, trim_buckets: int | str) -> DataFrame:
    """Drop `trim_buckets` samples from both ends of every batch. The count can be a number or a column name.

    Batches that are too short are dropped. `samples_before` and `batch_samples` then count only remaining samples.
    """
    end_index = f"batch_samples - {trim_buckets} - samples_before"
    return (
        segments.select(
            "*",
            *named_columns(
                _from=f"greatest({trim_buckets} - samples_before, 0)",
                _to=f"least({end_index}, size(samples))",
            ),
        )
        .filter("_from < _to")
        .withColumns(
            {
                "samples": F.expr(
                    "slice(samples, _from + 1, greatest(_to - _from, 0))"
                ),
                "next_sample": F.expr(
                    f"CASE WHEN {end_index} > size(samples) THEN next_sample END"
                ),
                "samples_before": F.expr(f"samples_before + _from - {trim_buckets}"),
                "batch_samples": F.expr(f"batch_samples - 2 * {trim_buckets}"),
            }
        )
        .drop("_from", "_to")
    )


def build_steady_segments(
    samples: DataFrame, records: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Build steady-state segments from a sensor frame, excluding idle time and batch edges."""
    segments = build_sampled_segments(
        sensor_cells(samples, settings), records, settings, frame_rows=samples.count()
    )
    return trim_edges(segments, settings.trim_buckets)


def get_sample_fields(segments: DataFrame) -> list[str]:
    """Return the field names of the sample struct."""
    return segments.schema["samples"].dataType.elementType.names


def explode_samples(segments: DataFrame) -> DataFrame:
    """Return one row per sample, with its batch, zero-based `sample_no` and `target` (see `effective_target_expr`)."""
    return (
        segments.selectExpr("*", "posexplode_outer(samples) AS (position, sample)")
        .selectExpr(
            *BATCH_KEY,
            "spec",
            "samples_before + position AS sample_no",
            f"{effective_target_expr('sample')} AS target",
            "sample.*",
        )
        .filter("sample_no IS NOT NULL")
        .drop("records_seen")
    )


def effective_target_expr(sample: str) -> str:
    """Return SQL for the target record (`id`, `zl_standard`, `zk_standard`) in effect for a sample, or null.

    A front sample uses the latest record anchored at or before it in its batch. Once that record expires, there is
    no fallback to an earlier one. A behind batch uses its earliest record for all of its samples.
    """
    segment_record = (
        f"get(records, CAST({sample}.records_seen - records_before - 1 AS INT))"
    )
    return f"""CASE
        WHEN station = 'behind' THEN inherited
        WHEN {sample}.second <= coalesce({segment_record}, inherited).expires THEN coalesce({segment_record}, inherited)
    END"""


def _moment_or_cell_expr(moment_expr: str, cell_expr: str) -> str:
    """Return SQL that selects the value of a moment (timeline row) if it has one cell, and the cell's value otherwise.

    Only single-cell spans can have been split into seconds, in which case the moment's value is more precise.
    """
    return f"if(size(cells) = 1, {moment_expr}, {cell_expr})"


def _sample_array_expr(cells_expr: str, fields: Mapping[str, str]) -> str:
    """Return SQL that maps each cell `c` in a timeline row's `cells_expr` array to a sample struct."""
    second = _moment_or_cell_expr("second", f"c.cell + {first_offset('c.seconds')}")
    return f"transform({cells_expr}, c -> {record(second=second, records_seen='records_seen', **fields)})"


def _build_segments(timeline: DataFrame, samples_expr: str) -> DataFrame:
    """Aggregate a timeline into segments, concatenating the `samples_expr` arrays of their rows."""
    segments = materialize(
        aggregate_daily_runs(
            number_daily_runs(timeline, records_seen="count(anchored)").select(
                "*", *named_columns(samples=samples_expr)
            ),
            samples="flatten(sort_array(collect_list(samples)))",
            records="sort_array(collect_list(anchored))",
            records_before="max(records_seen) - count(anchored)",
        )
    )
    return (
        segments.join(
            prepare_lookup_table(_link_segments_across_days(segments)),
            list(STATION_DAY_KEY),
            "left",
        )
        .select(
            "*",
            *named_columns(
                link="CASE WHEN run = 1 THEN opening WHEN closes_day THEN closing END"
            ),
        )
        .select(
            *SEGMENT_KEY,
            "block",
            "last_second",
            "spec",
            "samples",
            "records",
            "records_before",
            *named_columns(
                batch="batches_before + run",
                samples_before="coalesce(link.samples_before, 0)",
                batch_samples="coalesce(link.batch_samples, size(samples))",
                next_sample="link.next_sample",
                inherited="coalesce(link.inherited, CASE WHEN station = 'behind' THEN get(records, 0) END)",
            ),
        )
    )


def _get_day_boundary_segments(segments: DataFrame, **extra_columns: str) -> DataFrame:
    """Return each day's first and last segments with their `batch`. Segments in between are complete batches."""
    station_window = over(STATION_KEY, ["first_second"])
    continues_batch = f"row_number() {station_window} > 1 AND lag(batch_key) {station_window} <=> batch_key"
    return (
        segments.filter("run = 1 OR closes_day")
        .select(
            *SEGMENT_KEY, "block", "run", "batch_key", *named_columns(**extra_columns)
        )
        .select(
            "*",
            *named_columns(
                opened=f"CASE WHEN run > 1 THEN run - 1 WHEN {continues_batch} THEN 0 ELSE 1 END"
            ),
        )
        .select(
            "*",
            *named_columns(
                batch=f"sum(opened) {over(STATION_KEY, ['first_second'], ROWS_THROUGH_CURRENT)}"
            ),
        )
    )


def _link_segments_across_days(segments: DataFrame) -> DataFrame:
    """Compute the cross-day batch context for the `opening` and `closing` segments of each station and day."""
    boundary_segments = _get_day_boundary_segments(
        segments,
        sample_count="size(samples)",
        first_sample="get(samples, 0)",
        first_record="get(records, 0)",
        last_record="try_element_at(records, -1)",
    )
    batch_window = over(BATCH_KEY, ["block"], ROWS_UNBOUNDED)
    preceding_window = over(BATCH_KEY, ["block"], ROWS_BEFORE_CURRENT)
    link_struct = record(
        samples_before=f"sum(sample_count) {preceding_window}",
        batch_samples=f"sum(sample_count) {batch_window}",
        next_sample=f"lead(first_sample) IGNORE NULLS {over(BATCH_KEY, ['block'])}",
        inherited=f"if(station = 'front', last(last_record, true) {preceding_window}, min(first_record) {batch_window})",
    )
    return (
        boundary_segments.select("*", *named_columns(link=link_struct))
        .groupBy(*STATION_DAY_KEY)
        .agg(
            *named_columns(
                batches_before="min(batch) - 1",
                opening="min_by(link, run)",
                closing="max_by(link, run)",
            )
        )
    )
