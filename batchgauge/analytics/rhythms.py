"""Detect the dominant period of each batch and channel using an averaged periodogram (Bartlett, 1948)."""

from __future__ import annotations

from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.sql import named_columns, record
from batchgauge.operators.capability import CHANNEL_KEY
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

WINDOW_SAMPLES = 60

# Candidate periods are harmonics of a 20-minute base period, from 5 minutes down to 30 seconds.
BASE_SECONDS = 1200
HARMONICS = range(4, 41)

# A channel is cyclic if its dominant period explains more than this fraction of the variance.
CYCLIC_STRENGTH = 0.5

_TIE_TOLERANCE = 1e-9


def find_dominant_periods(
    channel_segments: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Return each channel's dominant period, with its amplitude and the fraction of variance it explains.

    Takes the output of `capability.build_channel_segments`. Each window is mean-centered, so slow drift is not
    detected as periodicity, and uses actual sample times, so stoppages and invalid samples do not shift the phase.
    Ties go to the longest period. A channel needs at least `WINDOW_SAMPLES` valid samples and some variation within
    a window.

    Batches are processed one window at a time, and the window powers are partially aggregated before the shuffle.
    """
    spectra = _split_into_windows(channel_segments).select(
        *CHANNEL_KEY,
        "spec",
        *named_columns(
            count="size(samples)",
            varies="array_min(samples.value) < array_max(samples.value)",
        ),
        _power_spectrum(settings.bucket_seconds).alias("spectrum"),
    )
    agg_exprs = named_columns(
        sample_count="sum(count)",
        varies="bool_or(varies)",
        scatter="sum(spectrum[0])",
        powers=f"array({', '.join(f'sum(spectrum[{n + 1}])' for n in range(len(HARMONICS)))})",
    )
    is_peak = f"transform(powers, power -> power >= array_max(powers) * (1 - {_TIE_TOLERANCE}))"
    return (
        spectra.groupBy(*CHANNEL_KEY, "spec")
        .agg(*agg_exprs)
        .filter(f"sample_count >= {WINDOW_SAMPLES} AND varies")
        .select("*", *named_columns(best=f"int(array_position({is_peak}, true)) - 1"))
        .select(
            *CHANNEL_KEY,
            "spec",
            "sample_count",
            *named_columns(
                period_seconds=f"{BASE_SECONDS} / ({HARMONICS.start} + best)",
                amplitude="sqrt(2 * powers[best] / sample_count)",
                strength="try_divide(powers[best], scatter)",
                cyclic=f"strength > {CYCLIC_STRENGTH}",
            ),
        )
    )


def _split_into_windows(channel_segments: DataFrame) -> DataFrame:
    """Collect each window's valid `samples`.

    Invalid samples still count toward window boundaries, and a window may span two segments.
    """
    offset = f"int(n * {WINDOW_SAMPLES} - samples_before)"
    seconds, values = (
        f"slice({column}, greatest({offset}, 0) + 1, least({offset}, 0) + {WINDOW_SAMPLES})"
        for column in ("sample_seconds", "readings")
    )
    samples = (
        f"zip_with({seconds}, {values}, (at, x) -> {record(second='at', value='x')})"
    )
    window_struct = record(
        window_no="n",
        samples=f"filter({samples}, s -> s.value >= lsl_valid AND s.value <= usl_valid)",
    )
    first_window, last_window = (
        f"(samples_before + {index}) DIV {WINDOW_SAMPLES}"
        for index in (0, "size(readings) - 1")
    )
    return (
        channel_segments.filter("size(readings) > 0")
        .selectExpr(
            *CHANNEL_KEY,
            "spec",
            f"inline(transform(sequence({first_window}, {last_window}), n -> {window_struct}))",
        )
        .filter("size(samples) > 0")
        .groupBy(*CHANNEL_KEY, "spec", "window_no")
        .agg(*named_columns(samples="flatten(collect_list(samples))"))
    )


def _power_spectrum(bucket_seconds: int) -> Column:
    """Return an array column of a window's centered sum of squares, followed by its power at each harmonic.

    Every candidate period divides the base period, so samples can be phase-folded onto it even when there are gaps,
    and a single FFT gives the power at all harmonics.
    """
    bin_seconds = gcd(bucket_seconds, BASE_SECONDS)
    num_bins = BASE_SECONDS // bin_seconds

    @F.arrow_udf("array<double>")
    def compute_spectrum(seconds: pa.Array, values: pa.Array) -> pa.Array:
        counts = values.value_lengths().to_numpy()
        readings = values.flatten().to_numpy()
        window_ids = np.repeat(np.arange(len(counts)), counts)
        residuals = readings - (np.bincount(window_ids, readings) / counts)[window_ids]
        phases = (
            seconds.flatten().to_numpy()
            // bucket_seconds
            * (bucket_seconds // bin_seconds)
            % num_bins
        )
        folded = np.bincount(
            window_ids * num_bins + phases, residuals, len(counts) * num_bins
        ).reshape(-1, num_bins)
        powers = (
            2
            * np.abs(np.fft.fft(folded).take(HARMONICS, axis=1, mode="wrap")) ** 2
            / counts[:, None]
        )
        spectra = np.column_stack([np.bincount(window_ids, residuals**2), powers])
        return pa.ListArray.from_arrays(
            np.arange(len(counts) + 1) * spectra.shape[1], spectra.ravel()
        )

    return compute_spectrum("samples.second", "samples.value")
