"""Test detection of periodic disturbances injected into synthetic batches."""

from __future__ import annotations

import random
from math import pi, sin

import pytest

from batchgauge import ReportSettings
from batchgauge.analytics.queries import periodic_disturbances
from tests.builders import sample, write_input_tables


def test_detects_periodicity_across_midnight_downtime_and_level_shift_but_not_in_noise(
    spark, tmp_path
):
    rng = random.Random(0)
    running_seconds = [
        second for second in range(-250, 1790, 10) if not 500 <= second < 740
    ]
    rows = [
        sample(
            second,
            front_zk_op=300 + 3 * (index >= 120) + 2 * sin(2 * pi * second / 120),
            front_zk_mc=rng.gauss(300, 1),
            behind_zk_op=300.0 + index // 60,
            behind_zk_mc=rng.gauss(300, 1) if index < 59 else None,
        )
        for index, second in enumerate(running_seconds)
    ]
    input_dir = write_input_tables(tmp_path, sensor_samples=rows)
    noise_row, periodic_row = sorted(
        periodic_disturbances(
            spark, input_dir, ReportSettings(trim_buckets=0)
        ).collect()
    )
    assert (noise_row.station, noise_row.side, noise_row.cyclic) == (
        "front",
        "mc",
        False,
    )
    assert (
        periodic_row[:8] == (1, "front", 1, "zk", "op", "A", 180, 120)
        and periodic_row.cyclic
    )
    assert (periodic_row.amplitude, periodic_row.strength) == pytest.approx((2, 1))
