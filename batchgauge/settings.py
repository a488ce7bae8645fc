"""Immutable settings for batch detection, spec limits and incremental refreshes."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import datetime, timedelta


@dataclass(frozen=True)
class RelativeLimits:
    """Limits as fractions of the target: `tolerance` bounds in-spec readings and `plausible` bounds valid ones."""

    tolerance: float = 0.03
    plausible: float = 0.05


@dataclass(frozen=True)
class TieredLimits:
    """Limits as absolute deviations from the target, with wider limits for targets at or above `threshold`."""

    threshold: float = 400.0
    tolerance: float = 4.0
    plausible: float = 10.0
    large_tolerance: float = 10.0
    large_plausible: float = 15.0


LimitRule = RelativeLimits | TieredLimits


@dataclass(frozen=True)
class ReportSettings:
    """Settings for aggregating sensor rows into batch statistics.

    Attributes:
        weight_limits: Limits for the `zl` metric (weight per metre).
        width_limits: Limits for the `zk` metric (width in millimetres).
        min_speed: A station counts as running when the machine is on and its speed is strictly above this value.
        bucket_seconds: Length of the clock-aligned downsampling buckets. One sample is taken per bucket.
        trim_buckets: Number of running buckets trimmed from each end of a batch.
        pairing_window: Maximum time from the start of a front batch to the end of its paired behind batch.
        split_by: Additional signals, named without the station prefix, that start a new batch when they change.
        spec_pattern: Regular expression whose first capture group extracts the product name from a spec.
    """

    weight_limits: LimitRule = RelativeLimits()
    width_limits: LimitRule = TieredLimits()
    min_speed: float = 5.0
    bucket_seconds: int = 10
    trim_buckets: int = 30
    pairing_window: timedelta = timedelta(hours=3)
    split_by: tuple[str, ...] = ()
    spec_pattern: str | None = None

    def __post_init__(self) -> None:
        if self.bucket_seconds < 1:
            raise ValueError("bucket_seconds must be at least 1")
        if self.trim_buckets < 0:
            raise ValueError("trim_buckets must not be negative")
        if self.pairing_window < timedelta(0):
            raise ValueError("pairing_window must not be negative")

    def limit_rule(self, metric: str) -> LimitRule:
        """Return the limit rule for the `zl` or `zk` metric."""
        return {"zl": self.weight_limits, "zk": self.width_limits}[metric]


@dataclass(frozen=True)
class ResumeSettings:
    """Settings for the time range that a refresh reads. Naive datetimes are in plant local time.

    Attributes:
        default_start: Start time for lines with no stored batch.
        end: Optional exclusive end time, to stop the run before the current time.
        sensor_lookback: How far to read before the resume point, to find the actual start of the open batch.
        standards_lookback: The equivalent lookback window for target records.
        plant_zone: The plant's time zone, as an offset or a region name.
        now: The current time, an exclusive upper bound regardless of `end`. If unset, each run reads the clock once.
    """

    default_start: datetime = datetime(2022, 3, 1)
    end: datetime | None = None
    sensor_lookback: timedelta = timedelta(hours=12)
    standards_lookback: timedelta = timedelta(hours=24)
    plant_zone: str = "+08:00"
    now: datetime | None = None


DEFAULT_REPORT = ReportSettings()

# Scheduled runs read up to the current time. Runs over stored tables use a fixed end time for reproducibility.
RESUME_UNTIL_NOW = ResumeSettings()
DEFAULT_RESUME = ResumeSettings(end=datetime(2026, 1, 1), now=datetime(2026, 1, 1))


def parse_settings(toml: str) -> tuple[ReportSettings, ResumeSettings]:
    """Parse settings from the `[report]` and `[resume]` TOML tables, using defaults for omitted keys.

    Durations are tables such as `{ hours = 3 }`. Limit rules are tables with a `kind` of `relative` or `tiered`.
    """
    tables = tomllib.loads(toml)
    if unknown_keys := set(tables) - {"report", "resume"}:
        raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
    report_kwargs, resume_kwargs = (
        {name: _parse_setting(value) for name, value in tables.get(table, {}).items()}
        for table in ("report", "resume")
    )
    return ReportSettings(**report_kwargs), ResumeSettings(**resume_kwargs)


def _parse_setting(value: object) -> object:
    match value:
        case {"kind": "relative", **fields}:
            return RelativeLimits(**fields)
        case {"kind": "tiered", **fields}:
            return TieredLimits(**fields)
        case dict():
            return timedelta(**value)
        case list():
            return tuple(value)
    return value
