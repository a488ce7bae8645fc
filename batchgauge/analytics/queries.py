"""Query entry points that run each analysis against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgauge.analytics import (
    charts,
    comparisons,
    distributions,
    drift,
    feed_health,
    material,
    resampling,
    rhythms,
    scorecards,
    segments,
    studies,
    targets,
    trends,
    uptime,
)
from batchgauge.operators.batches import build_sampled_segments
from batchgauge.operators.capability import summarize_batches
from batchgauge.operators.cells import sensor_cells
from batchgauge.plans.inputs import (
    read_batches,
    read_channel_segments,
    read_feed,
    read_parsed_payloads,
    read_records,
    read_samples,
    read_steady_segments,
)
from batchgauge.schemas import CHANNELS
from batchgauge.session import ensure_parallelism
from batchgauge.settings import DEFAULT_REPORT, ReportSettings
from batchgauge.sources.feed import map_readings_to_lines, settle_redeliveries
from batchgauge.sources.plant import read_table


def report_long_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stored report to one row per batch and measured channel, for dashboards."""
    return scorecards.unpivot_channels(read_table(spark, data_dir, "batch_reports"))


def daily_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quality scorecard per line and production day."""
    return scorecards.build_daily_scorecard(read_batches(spark, data_dir))


def spec_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up final width quality by product and line, with subtotals."""
    return scorecards.build_spec_rollup(read_batches(spark, data_dir))


def worst_batches_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five batches with the lowest capability per line and month."""
    return scorecards.find_worst_batches(read_batches(spark, data_dir))


def line_ranking_per_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the lines that make each product, best first, to guide scheduling."""
    return scorecards.rank_lines(read_batches(spark, data_dir))


def nonconformance_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Pareto breakdown of each line's out-of-spec samples."""
    return scorecards.build_defect_pareto(read_batches(spark, data_dir))


def capability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track final width capability across consecutive batches of each product."""
    return trends.compute_cpk_trend(read_batches(spark, data_dir))


def low_capability_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive low-capability batches on a line."""
    return trends.find_incapable_streaks(read_batches(spark, data_dir))


def long_term_performance(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute long-term Pp and Ppk of final width, with within-batch and between-batch variance."""
    return comparisons.compute_pooled_performance(
        read_batches(spark, data_dir), settings
    )


def auto_control_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether batches have higher capability under automatic control than under manual control."""
    return comparisons.compute_control_effect(read_batches(spark, data_dir))


def side_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure systematic differences between the two sides, which suggest a misaligned die or gauge."""
    return comparisons.compute_side_differences(read_batches(spark, data_dir))


def station_width_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure width shrinkage between stations and how strongly upstream offsets propagate downstream."""
    return comparisons.compute_width_shift(read_batches(spark, data_dir))


def standard_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each target record matches the sensor archive, with a reason for unmatched records."""
    return targets.explain_matches(
        read_samples(spark, data_dir), read_records(spark, data_dir)
    )


def standard_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target records with overlapping time ranges on the same line."""
    return targets.find_overlapping_records(
        ensure_parallelism(read_records(spark, data_dir), "id")
    )


def spec_target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of weight and width targets per product and line."""
    return targets.build_target_history(read_table(spark, data_dir, "front_standards"))


def payload_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges that no valid payload covers, for planning a backfill."""
    return feed_health.find_coverage_gaps(read_parsed_payloads(spark, data_dir))


def tag_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long gaps in a tag's readings, which forward fill would hide."""
    readings, tags, _ = read_feed(spark, data_dir)
    return feed_health.find_reading_gaps(readings, tags)


def tag_time_weighted_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly time-weighted statistics per numeric tag, for long-term trends."""
    readings, tags, lines = read_feed(spark, data_dir)
    return feed_health.compute_hourly_time_weighted_stats(
        map_readings_to_lines(settle_redeliveries(readings), tags, lines)
    )


def approx_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of seconds with readings and the arrival delays per line and day."""
    readings, tags, _ = read_feed(spark, data_dir)
    return feed_health.compute_daily_health(readings, tags)


def frozen_sensor_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gauges stuck at one value for minutes, which falsely suggests perfect capability."""
    return uptime.find_flatlines(read_samples(spark, data_dir))


def stop_episodes(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """List each station's stops, showing the downtime excluded from the report."""
    return uptime.find_stops(read_samples(spark, data_dir), settings)


def line_availability(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute running time, metres produced and speed attainment per line and production day."""
    return uptime.compute_availability(read_samples(spark, data_dir), settings)


def material_usage(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compare rubber consumption with the weight target per line, product and production day."""
    records = read_records(spark, data_dir).filter("station = 'front'")
    return material.compute_material_usage(
        read_samples(spark, data_dir, "front"), records, settings
    )


def spec_changeovers(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute changeover times between products, for production sequencing."""
    steady_segments = read_steady_segments(spark, data_dir, settings, "behind")
    return uptime.compute_changeover_times(
        summarize_batches(steady_segments, CHANNELS, settings)
    )


def out_of_spec_excursions(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Find sustained out-of-spec runs so the affected material can be put on hold."""
    return charts.find_out_of_spec_runs(
        read_channel_segments(spark, data_dir, settings), settings
    )


def xbar_r_chart(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute X-bar and R charts per batch and channel."""
    return charts.compute_xbar_r_chart(
        read_channel_segments(spark, data_dir, settings), settings
    )


def control_rule_violations(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Find samples that violate any of the four Western Electric rules."""
    return charts.find_rule_violations(
        read_channel_segments(spark, data_dir, settings), settings
    )


def ewma_drift(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute an EWMA chart per batch and channel."""
    return drift.compute_ewma_chart(
        read_channel_segments(spark, data_dir, settings), settings
    )


def cusum_shift_alarms(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Detect small sustained shifts from the target using CUSUM."""
    return drift.detect_cusum_alarms(
        read_channel_segments(spark, data_dir, settings), settings
    )


def mean_shift_segments(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Split each batch and channel at change points in the mean, to show when adjustments and disturbances occurred."""
    return segments.segment_by_mean_shift(
        read_channel_segments(spark, data_dir, settings), settings
    )


def periodic_disturbances(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Find the dominant period per batch and channel, to distinguish surging or controller oscillation from noise."""
    return rhythms.find_dominant_periods(
        read_channel_segments(spark, data_dir, settings), settings
    )


def bootstrap_cpk_interval(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Bootstrap a 90% confidence interval for each batch's final width Cpk, to quantify uncertainty in short batches."""
    channel_segments = read_channel_segments(spark, data_dir, settings, "behind")
    return resampling.compute_cpk_intervals(channel_segments, settings).drop(
        "station", "metric"
    )


def sigma_clipped_limits(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute sigma-clipped natural control limits per line, product and channel."""
    return distributions.compute_clipped_limits(
        distributions.get_running_rows(read_samples(spark, data_dir), settings)
    )


def approx_channel_quantiles(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Estimate quantiles per product and channel, for assessing tolerances without assuming normality."""
    return distributions.compute_approx_quantiles(
        distributions.get_running_rows(read_samples(spark, data_dir), settings)
    )


def production_day_capability(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute overall process performance per line, production day and channel."""
    return studies.compute_daily_performance(
        read_channel_segments(spark, data_dir, settings), settings
    )


def tolerance_what_if(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute each product's pass rate under tighter and wider tolerances."""
    return studies.evaluate_tolerance_scenarios(
        read_channel_segments(spark, data_dir, settings)
    )


def trim_sensitivity(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Measure how much trimming batch edges inflates each line's quality metrics."""
    samples = read_samples(spark, data_dir)
    records = read_records(spark, data_dir)
    sampled_segments = build_sampled_segments(
        sensor_cells(samples, settings), records, settings, frame_rows=samples.count()
    )
    return studies.evaluate_trim_scenarios(sampled_segments, settings)


def station_transport_lag(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Estimate the transport lag from extrusion to cutting on each line."""
    return studies.estimate_transport_lags(
        read_channel_segments(spark, data_dir, settings), settings
    )
