"""Completeness and latency metrics for the historian feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchgauge.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    epoch_second,
    floor_to,
    from_epoch_second,
)
from batchgauge.functions.sql import explode_variants, named_columns
from batchgauge.operators.ordered import (
    Series,
    lead_value,
    add_next_second_within,
    lag_value,
    running_sum,
    scan,
)
from batchgauge.operators.presence import (
    cell_exprs,
    first_offset,
    last_offset,
    merge_cells,
)
from batchgauge.session import materialize
from batchgauge.sources.payloads import IS_VALID_PAYLOAD


def find_coverage_gaps(parsed_payloads: DataFrame) -> DataFrame:
    """Find intervals in each line's requested history that no valid payload covers, given `parse_payloads` output.

    Computes running counts of opened and closed slices at each slice boundary. An interval is uncovered when the
    two counts are equal for valid slices.
    """
    boundaries = (
        {"second": epoch_second("slice_start"), "opens": "true"},
        {"second": f"{epoch_second('slice_end')} + 1", "opens": "false"},
    )
    counters = {
        "good_opened": "is_good AND opens",
        "good_closed": "is_good AND NOT opens",
        "failed_opened": "NOT is_good AND opens",
        "failed_closed": "NOT is_good AND NOT opens",
    }
    boundary_counts = (
        materialize(
            parsed_payloads.select("line_code", "slice_start", "slice_end", "verdict")
        )
        .filter(f"{IS_VALID_PAYLOAD} OR verdict IN ('not_json', 'bad_shape')")
        .select(
            "line_code",
            *named_columns(is_good=IS_VALID_PAYLOAD),
            explode_variants(boundaries),
        )
        .groupBy("line_code", "second")
        .agg(
            *named_columns(
                **{
                    name: f"count_if({condition})"
                    for name, condition in counters.items()
                }
            )
        )
    )
    timeline = Series(["line_code"], ["second"], floor_to("second", WEEK))
    return (
        scan(
            boundary_counts,
            timeline,
            next_second=lead_value("second"),
            **{name: running_sum(name) for name in counters},
        )
        .filter("good_opened = good_closed AND next_second IS NOT NULL")
        .groupBy("line_code", "good_opened")
        .agg(
            *named_columns(
                gap_start=from_epoch_second("min(second)"),
                gap_end=from_epoch_second("max(next_second) - 1"),
                gap_seconds="max(next_second) - min(second)",
                failed_count="max(failed_opened) - min(failed_closed)",
            )
        )
        .drop("good_opened")
    )


def find_reading_gaps(
    readings: DataFrame, tags: DataFrame, longer_than: int = 600
) -> DataFrame:
    """Find gaps between a tag's readings that exceed `longer_than` seconds, which must be at least 60.

    `line_active_seconds` counts the seconds within the gap in which any tag on the line reported. Zero means the line
    was off; a high count indicates a failed gauge. It is the difference in a running count between the gap's endpoints.
    """
    if longer_than < MINUTE:
        raise ValueError(
            "Silences are found between minutes, so longer_than must be at least 60 seconds"
        )
    day = floor_to("cell", DAY)
    tag_seconds = readings.select("tag", *named_columns(second=epoch_second("dt")))
    tag_minutes = materialize(
        merge_cells(
            tag_seconds.select("tag", *named_columns(**cell_exprs("second", MINUTE)))
        ).join(tags, "tag")
    )
    line_minutes = scan(
        merge_cells(
            tag_minutes.select("line_code", "cell", "seconds")
        ).withColumnRenamed("seconds", "line_seconds"),
        Series(["line_code"], ["cell"], day),
        line_total=running_sum("bit_count(line_seconds)"),
    )

    def active_seconds_before(offset: str) -> str:
        return f"line_total - bit_count(shiftright(line_seconds, {offset}))"

    first = first_offset("seconds")
    last = last_offset("seconds")
    last_reading = f"struct(cell + {last} AS second, {active_seconds_before(f'{last} + 1')} AS active)"
    with_line_totals = materialize(
        tag_minutes.join(line_minutes, ["line_code", "cell"])
    )
    return (
        scan(
            with_line_totals,
            Series(["tag"], ["cell"], day),
            before=lag_value(last_reading),
        )
        .select(
            "tag",
            *named_columns(
                silent_from=from_epoch_second("before.second"),
                silent_until=from_epoch_second(f"cell + {first}"),
            ),
            "line_code",
            "column_name",
            *named_columns(
                silent_seconds=f"cell + {first} - before.second",
                line_active_seconds=f"{active_seconds_before(first)} - before.active",
            ),
        )
        .filter(f"silent_seconds > {longer_than}")
    )


def compute_hourly_time_weighted_stats(
    typed_readings: DataFrame, max_fill_seconds: int = 600
) -> DataFrame:
    """Compute the time-weighted mean, minimum and maximum per numeric tag and hour.

    Expects one typed reading per tag and second. Each value is forward-filled until the tag's next reading, for at
    most `max_fill_seconds`.
    """
    numeric_readings = typed_readings.filter("number_value IS NOT NULL").select(
        "tag",
        "line_id",
        "column_name",
        "number_value",
        *named_columns(second=epoch_second("dt")),
    )
    return (
        add_next_second_within(numeric_readings, ["tag"], max_fill_seconds)
        .select(
            "*",
            *named_columns(until=f"coalesce(next_second, second + {max_fill_seconds})"),
        )
        .select(
            "*",
            *named_columns(
                hour=f"explode(sequence({floor_to('second', HOUR)}, until - 1, {HOUR}))"
            ),
        )
        .select(
            "*",
            *named_columns(
                held=f"least(until, hour + {HOUR}) - greatest(second, hour)"
            ),
        )
        .groupBy(
            "tag",
            *named_columns(hour_start=from_epoch_second("hour")),
            "line_id",
            "column_name",
        )
        .agg(
            *named_columns(
                covered_seconds="sum(held)",
                mean_value="sum(number_value * held) / sum(held)",
                min_value="min(number_value)",
                max_value="max(number_value)",
            )
        )
    )


def compute_daily_health(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct active seconds and arrival delay percentiles per line and date.

    The HyperLogLog and quantile sketches are mergeable, so only the sketches are shuffled. The distinct count error
    is typically under 1%, and the delay percentiles have at most 0.1% rank error.
    """
    second = epoch_second("dt")
    return (
        readings.join(tags, "tag")
        .groupBy("line_code", *named_columns(reading_date="CAST(dt AS DATE)"))
        .agg(
            *named_columns(
                delivery_count="count(*)",
                active_seconds=f"hll_sketch_estimate(hll_sketch_agg({second}, 14))",
                delays="percentile_approx(CAST(CAST(received_at - dt AS BIGINT) AS DOUBLE), array(0.5, 0.99), 2000)",
            )
        )
        .selectExpr(
            "* EXCEPT (delays)", "delays[0] AS delay_p50", "delays[1] AS delay_p99"
        )
    )
