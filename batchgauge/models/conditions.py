"""Compute each batch's operating conditions and process capability."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchgauge.functions.numbers import zero_if_constant
from batchgauge.functions.sql import case_when, named_columns
from batchgauge.operators import batches, capability
from batchgauge.operators.batches import BATCH_KEY
from batchgauge.operators.cells import get_measured_channels, sensor_cells
from batchgauge.schemas import STATION_SPEED
from batchgauge.session import prepare_lookup_table, materialize
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

CONDITIONS = (
    "relative_speed",
    "speed_swing",
    "stop_count",
    "manual_share",
    "untargeted_share",
)

# With fewer samples, a batch's Cpk is too unreliable to train on.
MIN_BUCKETS = 30

# Cpk is clipped to this range for modelling, since batches outside it are already clearly incapable or capable.
CPK_RANGE = (-1.0, 3.0)


def measure_conditions(
    samples: DataFrame, records: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Return one row per station and trimmed batch, with its `spec`, time range and `bucket_count`.

    Columns:
        cpk, bounded_cpk: The mean of both sides for the worse metric, raw and clipped to `CPK_RANGE`. Null if any
            gauge has no Cpk or the batch is shorter than `MIN_BUCKETS`.
        line_speed, extruder_speed: Mean speeds over the batch's samples.
        relative_speed: The station's mean speed divided by its average across batches of this line, station and spec.
        speed_swing: The coefficient of variation of the station's speed.
        stop_count: The number of idle periods between the batch's samples.
        manual_share, untargeted_share: The fractions of samples without automatic control and without a target record.
    """
    cells = sensor_cells(samples, settings, shared=("control", *STATION_SPEED.values()))
    all_segments = batches.build_sampled_segments(
        cells, records, settings, keep_idle=True, frame_rows=samples.count()
    )
    running_segments = batches.drop_idle(all_segments)
    trimmed_segments = materialize(
        batches.trim_edges(running_segments, settings.trim_buckets)
    )
    channel_segments = capability.build_channel_segments(
        trimmed_segments, get_measured_channels(samples), settings
    )
    batch_cpk = (
        capability.compute_side_rollups(
            capability.compute_channel_stats(channel_segments, settings)
        )
        .groupBy(*BATCH_KEY)
        .agg(
            *named_columns(
                worst_cpk="CASE WHEN count(cpk_avg) = count(*) THEN min(cpk_avg) END"
            )
        )
    )

    speed_expr = case_when("station", STATION_SPEED)
    conditions = (
        batches.explode_samples(trimmed_segments)
        .groupBy(*BATCH_KEY, "spec")
        .agg(
            *named_columns(
                start_datetime=capability.bucket_start("min(second)", settings),
                end_datetime=capability.bucket_start("max(second)", settings),
                bucket_count="count(*)",
                line_speed="avg(line_velocity_real)",
                extruder_speed="avg(top_extruder_velocity)",
                own_speed=f"avg({speed_expr})",
                speed_swing=f"try_divide({zero_if_constant('stddev_pop', speed_expr)}, avg({speed_expr}))",
                stop_count="count_if(stops_next) - CAST(max_by(stops_next, second) AS INT)",
                manual_share="count_if(NOT control) / count(*)",
                untargeted_share="count_if(target IS NULL) / count(*)",
            )
        )
    )
    product_key_expr = "struct(line_id, station, spec) AS product"
    batch_stats = materialize(
        conditions.join(batch_cpk, list(BATCH_KEY)).selectExpr("*", product_key_expr)
    )
    baseline_speeds = batch_stats.groupBy("product").agg(
        *named_columns(usual_speed="avg(own_speed)")
    )
    min_cpk, max_cpk = CPK_RANGE
    derived_cols = named_columns(
        relative_speed="try_divide(own_speed, usual_speed)",
        cpk=f"CASE WHEN bucket_count >= {MIN_BUCKETS} THEN worst_cpk END",
        bounded_cpk=f"CASE WHEN cpk < {min_cpk} THEN {min_cpk} WHEN cpk > {max_cpk} THEN {max_cpk} ELSE cpk END",
    )
    joined = batch_stats.join(prepare_lookup_table(baseline_speeds), "product")
    return joined.select("*", *derived_cols).drop(
        "product", "own_speed", "usual_speed", "worst_cpk"
    )
