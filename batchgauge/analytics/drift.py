"""EWMA and CUSUM charts for detecting slow drift and small shifts.

Both take the output of `capability.build_channel_segments` and are recurrences that cannot be expressed as window
functions. A pandas UDF processes each chunk of a batch, and `apply_recurrence` propagates state between chunks.
"""

from __future__ import annotations

from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.quality import EPSILON
from batchgauge.functions.sql import (
    ROWS_BEFORE_CURRENT,
    double_literal,
    named_columns,
    over,
)
from batchgauge.operators.capability import CHANNEL_KEY, bucket_start
from batchgauge.operators.recurrence import apply_recurrence
from batchgauge.operators.series import SAMPLES_PER_CHUNK, build_valid_chunks
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

# Standard deviation of a process with Cp = 1.
_NOMINAL_SIGMA = "((usl - lsl) / 6)"


def compute_ewma_chart(
    segments: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT,
    alpha: float = 0.2,
    samples_per_chunk: int = SAMPLES_PER_CHUNK,
) -> DataFrame:
    """Return each valid sample with its exponentially weighted moving average, initialized to the batch target.

    The alarm limit is three standard deviations of the EWMA for a process with Cp = 1.
    """

    @F.pandas_udf("exit double, ewma array<double>")
    def ewma_udf(initial_states: pd.Series, chunks: pd.Series) -> pd.DataFrame:
        results = []
        for state, readings in zip(initial_states, chunks, strict=True):
            means = list(
                accumulate(
                    readings.tolist(),
                    lambda mean, x: alpha * x + (1 - alpha) * mean,
                    initial=state,
                )
            )
            results.append((means[-1], means[1:]))
        return pd.DataFrame(results, columns=["exit", "ewma"])

    limit = f"{double_literal(3 * (alpha / (2 - alpha)) ** 0.5)} * {_NOMINAL_SIGMA} + {double_literal(EPSILON)}"
    return (
        apply_recurrence(
            build_valid_chunks(segments, samples_per_chunk),
            CHANNEL_KEY,
            "standard",
            ewma_udf("entry", "readings"),
        )
        .selectExpr(
            *CHANNEL_KEY,
            "standard",
            "lsl",
            "usl",
            "inline(arrays_zip(sample_seconds, readings, result.ewma))",
        )
        .select(
            *CHANNEL_KEY,
            *named_columns(
                dt=bucket_start("sample_seconds", settings),
                sample_value="readings",
                ewma="ewma",
                alarm=f"abs(ewma - standard) > {limit}",
            ),
        )
    )


def detect_cusum_alarms(
    segments: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT,
    allowance: float = 0.5,
    threshold: float = 5.0,
    samples_per_chunk: int = SAMPLES_PER_CHUNK,
) -> DataFrame:
    """Detect shifts from the target with a two-sided CUSUM that resets after each alarm.

    `allowance` and `threshold` are in standard deviations of a process with Cp = 1.
    """

    @F.pandas_udf("exit array<double>, positions array<int>, sums array<double>")
    def cusum_udf(
        initial_states: pd.Series,
        chunks: pd.Series,
        targets: pd.Series,
        sigmas: pd.Series,
    ) -> pd.DataFrame:
        results = [
            _cusum(
                ((readings - target) / sigma).tolist(),
                *state.tolist(),
                allowance,
                threshold + EPSILON,
            )
            for state, readings, target, sigma in zip(
                initial_states, chunks, targets, sigmas, strict=True
            )
        ]
        return pd.DataFrame(results, columns=["exit", "positions", "sums"])

    step = cusum_udf("entry", "readings", "standard", F.expr(_NOMINAL_SIGMA))
    chunks = apply_recurrence(
        build_valid_chunks(segments.where("usl > lsl"), samples_per_chunk),
        CHANNEL_KEY,
        "array(0D, 0D)",
        step,
    )

    preceding_window = over(CHANNEL_KEY, ["chunk"], ROWS_BEFORE_CURRENT)
    last_alarm = (
        f"max(samples_before + try_element_at(result.positions, -1)) {preceding_window}"
    )
    last_alarm_offsets = chunks.select(
        "*",
        *named_columns(
            samples_before=f"coalesce(sum(size(readings)) {preceding_window}, 0)"
        ),
    ).select(
        *CHANNEL_KEY,
        "chunk",
        *named_columns(last_alarm=f"coalesce({last_alarm}, -1) - samples_before"),
    )
    alarms = """transform(result.positions, (position, i) -> struct(
        sample_seconds[position] AS second,
        result.sums[i] AS signed_sum,
        position - coalesce(get(result.positions, i - 1), last_alarm) AS samples_since
    ))"""
    return (
        chunks.join(last_alarm_offsets, [*CHANNEL_KEY, "chunk"])
        .selectExpr(*CHANNEL_KEY, f"inline({alarms})")
        .select(
            *CHANNEL_KEY,
            *named_columns(
                dt=bucket_start("second", settings),
                direction="if(signed_sum > 0, 'high', 'low')",
                cusum="abs(signed_sum)",
            ),
            "samples_since",
        )
    )


def _cusum(
    z_scores: list[float],
    upper_sum: float,
    lower_sum: float,
    allowance: float,
    threshold: float,
) -> tuple[list, list, list]:
    """Return the final upper and lower sums, the alarm positions, and the sum at each alarm (negated for low alarms)."""
    alarm_positions, alarm_sums = [], []
    for position, z_score in enumerate(z_scores):
        upper_sum = upper_sum + z_score - allowance
        lower_sum = lower_sum - z_score - allowance
        upper_sum = upper_sum if upper_sum > 0 else 0.0
        lower_sum = lower_sum if lower_sum > 0 else 0.0
        if upper_sum > threshold or lower_sum > threshold:
            alarm_positions.append(position)
            alarm_sums.append(upper_sum if upper_sum > threshold else -lower_sum)
            upper_sum = lower_sum = 0.0
    return [upper_sum, lower_sum], alarm_positions, alarm_sums
