"""The historian feed: one row per delivered reading, with its value as a JSON string."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchgauge.functions.signals import typed_json
from batchgauge.functions.sql import named_columns


def cast_readings(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """Inner join readings to the tag catalog, adding `line_code`, `column_name` and the three typed value columns."""
    return readings.join(tags, "tag").select(
        "*", *named_columns(**typed_json("raw_value", "column_name"))
    )


def map_readings_to_lines(
    readings: DataFrame, tags: DataFrame, lines: DataFrame
) -> DataFrame:
    """Apply `cast_readings` and inner join to the line catalog to add `line_id`."""
    return cast_readings(readings, tags).join(
        lines.select("line_code", "line_id"), "line_code"
    )


def get_unmatched_readings(
    readings: DataFrame, tags: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the readings that `map_readings_to_lines` drops, with a `verdict` of `unknown_tag` or `unknown_line`."""
    return (
        readings.join(tags, "tag", "left")
        .join(lines, "line_code", "left_anti")
        .select(
            *readings.columns,
            *named_columns(
                verdict="if(line_code IS NULL, 'unknown_tag', 'unknown_line')"
            ),
        )
    )


def settle_redeliveries(readings: DataFrame, delivery: str = "reading_id") -> DataFrame:
    """Deduplicate by tag and second, keeping the row with the highest `delivery` even if its value is invalid."""
    latest_exprs = {
        column: f"max_by({column}, {delivery})"
        for column in readings.columns
        if column not in ("tag", "dt")
    }
    return readings.groupBy("tag", "dt").agg(*named_columns(**latest_exprs))
