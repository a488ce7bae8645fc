"""Ingest the historian's payloads and feed into typed readings and the dense sensor frame."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from batchgauge.functions.clock import epoch_second
from batchgauge.functions.signals import VALUE_COLUMNS
from batchgauge.functions.sql import named_columns
from batchgauge.operators.dense import densify, get_active_hour_spans, pivot_signals
from batchgauge.operators.resume import ResumeScan
from batchgauge.plans.inputs import read_feed, read_parsed_payloads
from batchgauge.schemas import FINAL_WEIGHTS, SIGNALS
from batchgauge.session import alongside, materialize, resolve_output_dir
from batchgauge.sources import feed, payloads
from batchgauge.sources.archive import BY_DATE_AND_LINE, Archive
from batchgauge.sources.plant import read_sensor_frame, read_table
from batchgauge.sources.quarantine import Quarantine
from batchgauge.sources.table import Table


def payload_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate every landed payload. Undecodable payloads are quarantined, or fail the job in strict mode."""
    validated = materialize(read_parsed_payloads(spark, data_dir).drop("tags"))
    Quarantine(spark, resolve_output_dir(spark, output_dir), strict).add(
        "payloads", payloads.get_rejected_payloads(validated)
    )
    return validated.select(
        *payloads.PAYLOAD_HEADER, "verdict", "tag_count", "entry_count"
    )


def payload_decode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Decode every entry of the valid payloads into a typed reading. Rejected entries are also quarantined."""
    parsed = read_parsed_payloads(spark, data_dir)
    _, entries = payloads.decode_payloads(
        parsed, read_table(spark, data_dir, "tag_catalog")
    )
    Quarantine(spark, resolve_output_dir(spark, output_dir), strict).add(
        "entries", payloads.get_rejected_entries(entries)
    )
    return entries.select(
        "payload_id",
        "tag",
        "time_text",
        "line_id",
        "column_name",
        "dt",
        "verdict",
        *VALUE_COLUMNS,
    )


def sensor_frame_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the dense, typed, forward-filled one-second frame from all payloads.

    Writes the `sensor_frame` table, partitioned by line and date. A rerun overwrites it.
    """
    output_root = resolve_output_dir(spark, output_dir)
    parsed = read_parsed_payloads(spark, data_dir)
    frame = build_payload_frame(
        parsed,
        read_table(spark, data_dir, "tag_catalog"),
        Quarantine(spark, output_root, strict),
    )
    # The forward fill has already partitioned the rows by line and day, so the write needs no shuffle.
    table = Table(
        spark,
        f"{output_root}/sensor_frame",
        BY_DATE_AND_LINE,
        sort_by=["dt"],
        gather=False,
    )
    return table.write(frame).read()


def typed_tag_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one strictly typed reading per tag and second, with its line and signal. Unknown tags are quarantined."""
    readings, tags, lines = read_feed(spark, data_dir)
    quarantine = Quarantine(spark, resolve_output_dir(spark, output_dir), strict)
    quarantine.add("readings", feed.get_unmatched_readings(readings, tags, lines))
    typed_readings = feed.map_readings_to_lines(
        feed.settle_redeliveries(readings), tags, lines
    )
    return typed_readings.select(
        "tag", "dt", "reading_id", "line_id", "column_name", *VALUE_COLUMNS
    )


def tag_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per line and second and one column per signal, without filling gaps."""
    return pivot_signals(
        feed.map_readings_to_lines(*read_feed(spark, data_dir)), "reading_id"
    )


def feed_dense_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the feed onto a one-second grid covering the hours in which each line has readings."""
    return build_feed_frame(*read_feed(spark, data_dir))


def sensor_archive_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only_date: date | None = None,
) -> DataFrame:
    """Rewrite landed sensor rows deduplicated and sorted by time, and return source and archive row counts.

    Writes the `sensor_archive` table, partitioned by line and date. Only partitions present in the input are
    overwritten, limited to `only_date` if given.
    """
    landed = read_sensor_frame(spark, data_dir)
    if only_date is not None:
        midnight = f"TIMESTAMP_NTZ'{only_date.isoformat()}'"
        landed = landed.filter(f"dt >= {midnight} AND dt < {midnight} + INTERVAL 1 DAY")
    archive = Archive(
        spark, resolve_output_dir(spark, output_dir), "sensor_samples"
    ).replace(landed)

    group_keys = {"line_id": "line_id", "sample_date": "CAST(dt AS DATE)"}
    source_counts = landed.groupBy(*named_columns(**group_keys)).agg(
        *named_columns(source_rows="count(*)")
    )
    archive_stats = (
        (archive.read() if only_date is None else archive.between(only_date, only_date))
        .groupBy(*named_columns(**group_keys))
        .agg(
            *named_columns(row_count="count(*)", first_dt="min(dt)", last_dt="max(dt)")
        )
    )
    return source_counts.join(archive_stats, list(group_keys))


def build_payload_frame(
    parsed: DataFrame,
    tags: DataFrame,
    quarantine: Quarantine,
    scan: ResumeScan | None = None,
    period: int | None = None,
) -> DataFrame:
    """Build the sensor frame from `parse_payloads` output, with a row for every second that an `ok` payload covers.

    With a `scan`, seconds and entries are filtered to each line's range, and earlier values are not forward-filled
    into it. `period` is passed to `densify`.
    """
    parsed, entries = payloads.decode_payloads(parsed, tags)
    readings = payloads.extract_readings(entries)
    spans = parsed.filter("verdict = 'ok'").select(
        "line_id",
        *named_columns(
            first_second=epoch_second("slice_start"),
            last_second=epoch_second("slice_end"),
        ),
    )
    if scan is not None:
        readings = scan.readings(readings)
        spans = scan.spans(spans)
    with alongside(
        parsed.sparkSession,
        *payloads.build_quarantine_jobs(parsed, entries, quarantine),
    ):
        return densify(
            pivot_signals(readings, "payload_id", _get_signal_names(tags)),
            spans,
            period,
        )


def build_feed_frame(
    readings: DataFrame, tags: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build the sensor frame from raw feed readings."""
    mapped_readings = feed.map_readings_to_lines(readings, tags, lines)
    return densify(
        pivot_signals(mapped_readings, "reading_id", _get_signal_names(tags)),
        get_active_hour_spans(mapped_readings),
    )


def _get_signal_names(tags: DataFrame) -> list[str]:
    """Return the standard signal names, plus any final weight channels present in the tag catalog."""
    final_weight_rows = (
        tags.filter(tags["column_name"].isin(*FINAL_WEIGHTS))
        .select("column_name")
        .collect()
    )
    return [
        *SIGNALS,
        *(channel for channel in FINAL_WEIGHTS if (channel,) in final_weight_rows),
    ]
