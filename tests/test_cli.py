"""Tests for the CLI and settings files."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from batchgauge import RelativeLimits, ReportSettings, ResumeSettings, TieredLimits, cli
from batchgauge.settings import parse_settings
from tests.builders import collect_sorted_rows, sample, write_input_tables


def test_runs_job_with_settings_file(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in", sensor_samples=map(sample, range(0, 50, 10))
    )
    settings_path = tmp_path / "plant.toml"
    result_path = str(tmp_path / "result")
    settings_path.write_text("[report]\ntrim_buckets = 1\n")
    cli.main(
        [
            "station_batches",
            "--data",
            input_dir,
            "--settings",
            str(settings_path),
            "--result",
            result_path,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(result_path), "station", "bucket_count"
    ) == [("behind", 3), ("front", 3)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(capsys.readouterr().out.split()) >= cli.discover_jobs().keys()


def test_parse_settings_supports_limit_rules_durations_and_timestamps():
    toml = """
        [report]
        weight_limits = { kind = "relative", tolerance = 0.02 }
        width_limits = { kind = "tiered", threshold = 350 }
        pairing_window = { hours = 4 }
        split_by = ["order"]

        [resume]
        end = 2030-01-01T00:00:00
    """
    report_settings = ReportSettings(
        RelativeLimits(0.02),
        TieredLimits(350),
        pairing_window=timedelta(hours=4),
        split_by=("order",),
    )
    assert parse_settings(toml) == (
        report_settings,
        ResumeSettings(end=datetime(2030, 1, 1)),
    )
    with pytest.raises(ValueError, match="reprot"):
        parse_settings("[reprot]")
