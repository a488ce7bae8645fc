"""Actual rubber consumption compared with weight targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.analytics.uptime import MAX_GAP_SECONDS
from batchgauge.functions.clock import (
    MINUTE,
    epoch_second,
    floor_to,
    production_day,
    from_epoch_second,
)
from batchgauge.functions.signals import is_running
from batchgauge.functions.sql import named_columns
from batchgauge.operators.batches import build_target_segments, explode_samples
from batchgauge.operators.cells import build_spec_cells
from batchgauge.operators.ordered import add_next_second_within
from batchgauge.settings import DEFAULT_REPORT, ReportSettings


def compute_material_usage(
    samples: DataFrame,
    front_records: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT,
) -> DataFrame:
    """Compute metres produced and actual and target weight per line, production day and spec from front-station samples.

    A row counts as production when the station is running a named spec and the line is moving, including at batch
    edges. Row durations follow `uptime.compute_availability`. Weight totals include only rows with a positive target
    and positive weights on both sides. Each side is a separate strip, so the target applies once per side.
    """
    readings = samples.select(
        "line_id",
        *named_columns(
            second=epoch_second("dt"),
            speed=f"CASE WHEN {is_running('front', settings.min_speed)} THEN line_velocity_real END",
            weight="CASE WHEN front_zl_op > 0 AND front_zl_mc > 0 THEN front_zl_op + front_zl_mc END",
        ),
    ).distinct()
    derived_columns = named_columns(
        length=f"speed * coalesce(next_second - second, 1) / {MINUTE}",
        minute=floor_to("second", MINUTE),
    )
    running_rows = (
        add_next_second_within(readings, ["line_id"], MAX_GAP_SECONDS)
        .filter("speed > 0")
        .select("*", *derived_columns)
    )

    # Specs and targets are bucketed by minute, with a bitmask of the seconds they apply to, offset from `since`.
    minute_buckets = explode_samples(
        build_target_segments(
            build_spec_cells(samples, settings), front_records, settings
        )
    )
    targets = minute_buckets.filter("spec IS NOT NULL").select(
        "line_id",
        "spec",
        "target",
        "seconds",
        *named_columns(since="second", minute=floor_to("second", MINUTE)),
    )
    has_weight_and_target = (
        "weight IS NOT NULL AND target.zl_standard > 0 AND second <= target.expires"
    )

    def sum_if_weighed(amount: str) -> str:
        return f"sum(if({has_weight_and_target}, {amount}, 0))"

    return (
        running_rows.join(targets, ["line_id", "minute"])
        .filter(
            "second >= since AND (shiftright(seconds, CAST(second - since AS INT)) & 1) = 1"
        )
        .groupBy(
            "line_id",
            *named_columns(production_day=production_day(from_epoch_second("second"))),
            "spec",
        )
        .agg(
            *named_columns(
                metres="sum(length)",
                weighed_metres=sum_if_weighed("length"),
                used_weight=sum_if_weighed("length * weight"),
                target_weight=sum_if_weighed("length * 2 * target.zl_standard"),
            )
        )
        .withColumn("usage_ratio", F.try_divide("used_weight", "target_weight"))
    )
