"""Arithmetic on plant-local (wall-clock) timestamps.

All timestamps are timezone-naive. Spark's `timestampdiff`, `date_trunc` and `date_format` convert such values through
the session time zone and shift those that fall in a daylight-saving gap, so none of them is used here.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from batchgauge.functions.sql import text

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

PRODUCTION_DAY_START = timedelta(hours=8, minutes=30)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# The historian writes timestamps as yyyy/MM/dd HH:mm:ss.
_HISTORIAN_TIME_PATTERN = r"\A(?!0000)\d{4}/\d\d/\d\d \d\d:\d\d:\d\d\z"


def epoch_second(time: str) -> str:
    """Convert a timestamp to whole seconds since 1970-01-01 in wall-clock time."""
    return f"CAST(({time}) - {_EPOCH} AS BIGINT)"


def from_epoch_second(second: int | str) -> str:
    """Convert an epoch second to a timestamp; the inverse of `epoch_second`."""
    return f"({_EPOCH} + CAST({second} AS INTERVAL SECOND))"


def date_of(second: int | str) -> str:
    """Return the calendar date of an epoch second."""
    return f"CAST({from_epoch_second(second)} AS DATE)"


def floor_to(second: str, bucket_seconds: int) -> str:
    """Round an epoch second down to a multiple of `bucket_seconds`."""
    return f"(({second}) - pmod({second}, {bucket_seconds}))"


def midpoint_second(start: str, end: str) -> str:
    """Return the epoch second halfway between two timestamps, in either order, rounded down."""
    return f"shiftright({epoch_second(start)} + {epoch_second(end)}, 1)"


def interval(duration: timedelta) -> str:
    """Build an interval literal in whole seconds."""
    return f"INTERVAL '{int(duration.total_seconds())}' SECOND"


def production_day(time: str) -> str:
    """Return the date of the plant's production day, which starts at 08:30."""
    return f"CAST({time} - {interval(PRODUCTION_DAY_START)} AS DATE)"


def month_of(time: str) -> str:
    """Return the first day of the timestamp's calendar month."""
    return f"trunc(CAST({time} AS DATE), 'month')"


def parse_historian_time(time_text: str) -> str:
    """Parse a historian timestamp; return null if it is invalid or does not match the format exactly."""
    parsed = f"try_cast(replace({time_text}, '/', '-') AS TIMESTAMP_NTZ)"
    return (
        f"CASE WHEN {time_text} RLIKE {text(_HISTORIAN_TIME_PATTERN)} THEN {parsed} END"
    )


def format_historian_time(time: str) -> str:
    """Convert a timestamp to a string in the historian's format."""
    return f"replace(CAST({time} AS STRING), '-', '/')"


def plant_time_literal(timestamp: datetime, time_zone: str) -> str:
    """Build a plant-local timestamp literal. Timezone-aware values are converted to `time_zone`."""
    if timestamp.tzinfo is None:
        return f"TIMESTAMP_NTZ'{timestamp.isoformat(' ')}'"
    naive_utc = timestamp.astimezone(UTC).replace(tzinfo=None)
    return f"convert_timezone('UTC', {text(time_zone)}, {plant_time_literal(naive_utc, time_zone)})"


def to_utc(time: str, time_zone: str) -> str:
    """Convert a plant-local timestamp to a timezone-naive UTC timestamp."""
    return f"convert_timezone({text(time_zone)}, 'UTC', {time})"
