"""Aggregate a sensor frame into `presence` cells, labelled with the signals that define batch boundaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from batchgauge.functions.clock import MINUTE, epoch_second
from batchgauge.functions.signals import is_running
from batchgauge.functions.sql import named_columns
from batchgauge.operators.presence import cell_exprs, get_cell_width, merge_cells
from batchgauge.schemas import FLAGS, MEASUREMENTS, SPEEDS, STATIONS
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

_POSSIBLE_CHANNELS = tuple(
    f"{station}_{name}" for station, name in product(STATIONS, MEASUREMENTS)
)
_FIRST_VALUE_COLUMNS = (
    *_POSSIBLE_CHANNELS,
    *SPEEDS,
    *(f"{station}_running" for station in STATIONS),
)


def build_spec_cells(
    samples: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Aggregate a sensor frame into one-minute cells that record only which specs were present and when."""
    return merge_cells(_rows_to_cells(samples, settings, MINUTE, {}))


def sensor_cells(
    samples: DataFrame,
    settings: ReportSettings = DEFAULT_REPORT,
    shared: Sequence[str] = ("control",),
) -> DataFrame:
    """Build bucket-sized cells with all available channels, each station's running flag and the `shared` signals.

    A row may represent `held_seconds` identical rows, provided they fall within one cell (see `get_cell_width`).
    """
    value_exprs = {
        **{column: column for column in get_measured_channels(samples)},
        **{
            f"{station}_running": is_running(station, settings.min_speed)
            for station in STATIONS
        },
        **{column: column for column in shared},
    }
    return merge_sensor_cells(
        _rows_to_cells(
            samples, settings, get_cell_width(settings.bucket_seconds), value_exprs
        )
    )


def merge_sensor_cells(cells: DataFrame) -> DataFrame:
    """Merge the results of `sensor_cells` for different, possibly overlapping parts of a sensor frame."""
    columns = cells.columns
    return merge_cells(
        cells,
        first_of=[column for column in columns if column in _FIRST_VALUE_COLUMNS],
        any_of=[column for column in columns if column in FLAGS],
    )


def count_rows(samples: DataFrame) -> int:
    """Count the one-second rows that a sensor frame represents."""
    if "held_seconds" in samples.columns:
        return samples.selectExpr("coalesce(sum(held_seconds), 0)").first()[0]
    return samples.count()


def get_measured_channels(df: DataFrame) -> list[str]:
    """Return the channels present in a sensor frame or its cells. Statistics are computed only for these."""
    columns = df.columns
    return [channel for channel in _POSSIBLE_CHANNELS if channel in columns]


def get_stations(df: DataFrame) -> list[str]:
    """Return the stations that have a spec column. If one is missing, only the other station is processed."""
    return [station for station in STATIONS if f"{station}_norm_name" in df.columns]


def get_label_columns(df: DataFrame, settings: ReportSettings) -> list[str]:
    """Return the signal columns that start a new batch when their value changes."""
    return [
        f"{station}_{name}"
        for station in get_stations(df)
        for name in ("norm_name", *settings.split_by)
    ]


def _rows_to_cells(
    samples: DataFrame,
    settings: ReportSettings,
    width: int,
    value_exprs: Mapping[str, str],
) -> DataFrame:
    with_epoch_second = samples.select("*", *named_columns(second=epoch_second("dt")))
    cell_columns = cell_exprs("second", width)
    if "held_seconds" in samples.columns:
        cell_columns["seconds"] += " * (shiftleft(1L, CAST(held_seconds AS INT)) - 1)"
    return with_epoch_second.select(
        "line_id",
        *get_label_columns(samples, settings),
        *named_columns(**cell_columns, **value_exprs),
    )
