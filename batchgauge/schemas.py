"""Domain terminology and explicit schemas for all tables.

A line has two stations, `front` (extrusion) and `behind` (cutting). Each measures up to two metrics, `zl`
(weight per metre) and `zk` (width), on two sides, `op` (operator) and `mc` (drive). A channel is a combination of
station, metric and side. A spec (`norm_name`) identifies the product and a standard is its target value.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

Schema = Mapping[str, str]

STATIONS = ("front", "behind")
METRICS = ("zl", "zk")
SIDES = ("op", "mc")
GAUGES = tuple(f"{station}_{metric}" for station, metric in product(STATIONS, METRICS))
MEASUREMENTS = tuple(f"{metric}_{side}" for metric, side in product(METRICS, SIDES))

# The cutting station usually has no scale, so only six of the eight possible channels are measured.
CHANNELS = (
    "front_zl_op",
    "front_zl_mc",
    "front_zk_op",
    "front_zk_mc",
    "behind_zk_op",
    "behind_zk_mc",
)
FINAL_WEIGHTS = ("behind_zl_op", "behind_zl_mc")
STATION_SPEED = {"front": "top_extruder_velocity", "behind": "line_velocity_real"}
SPEEDS = ("top_extruder_velocity", "line_velocity_real", "line_velocity_set")
FLAGS = ("control", "status")

SIGNALS: Schema = {
    "front_norm_name": "string",
    "behind_norm_name": "string",
    **dict.fromkeys(CHANNELS + SPEEDS, "double"),
    **dict.fromkeys(FLAGS, "boolean"),
}

SIDE_STATS = ("mean", "cp", "ca", "cpk", "rate")
SIDE_COUNTS = ("qualified_count", "gt_usl_count", "lt_lsl_count", "valid_count")
ROLLUPS = ("cpk_avg", "rate_avg")

STAT_COLUMNS = tuple(
    f"{gauge}_{stat}"
    for gauge in GAUGES
    for stat in (
        "standard",
        *ROLLUPS,
        *(f"{name}_{side}" for side, name in product(SIDES, SIDE_STATS)),
    )
)
COUNT_COLUMNS = tuple(
    f"{gauge}_{name}_{side}"
    for gauge, side, name in product(GAUGES, SIDES, SIDE_COUNTS)
)

REPORT_HEADER_SCHEMA: Schema = {
    "line_id": "bigint",
    "control_rate": "float",
    "front_start_datetime": "timestamp_ntz",
    "front_end_datetime": "timestamp_ntz",
    "front_norm_name": "string",
    "front_count": "int",
    "behind_start_datetime": "timestamp_ntz",
    "behind_end_datetime": "timestamp_ntz",
    "behind_norm_name": "string",
    "behind_count": "int",
}

# The 94 columns that a refresh computes.
WRITTEN_REPORT_SCHEMA: Schema = {
    **REPORT_HEADER_SCHEMA,
    **dict.fromkeys(STAT_COLUMNS, "float"),
    **dict.fromkeys(COUNT_COLUMNS, "int"),
}

# Populated manually or by external systems; never modified by these jobs.
REPORT_NOTES_SCHEMA: Schema = {
    "shift_name": "string",
    "front_control_rate": "float",
    "extra_info": "string",
}

STORED_REPORT_SCHEMA: Schema = {
    "pk": "bigint",
    "id": "string",
    **WRITTEN_REPORT_SCHEMA,
    **REPORT_NOTES_SCHEMA,
}

_WIDENED_TYPES = {"float": "double", "int": "bigint"}
_STANDARDS_SCHEMA: Schema = {
    "id": "string",
    "line_no": "bigint",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "std1": "float",
    "std2": "float",
    "spec": "string",
}

_ARCHIVE_SCHEMAS: Mapping[str, Schema] = {
    "sensor_samples": {"line_id": "bigint", "dt": "timestamp_ntz", **SIGNALS},
    "front_standards": {**_STANDARDS_SCHEMA, "plan_no": "string"},
    "behind_standards": _STANDARDS_SCHEMA,
}

# The trial hall, where speeds are varied deliberately, has the same three tables under different names.
TRIAL_TABLES = {
    name: f"trial_{name.removeprefix('sensor_')}" for name in _ARCHIVE_SCHEMAS
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "line_catalog": {"line_id": "bigint", "line_code": "string", "line_name": "string"},
    "tag_catalog": {"tag": "string", "line_code": "string", "column_name": "string"},
    **_ARCHIVE_SCHEMAS,
    **{TRIAL_TABLES[name]: schema for name, schema in _ARCHIVE_SCHEMAS.items()},
    "tag_payloads": {
        "payload_id": "bigint",
        "line_code": "string",
        "slice_start": "timestamp_ntz",
        "slice_end": "timestamp_ntz",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
    "tag_readings": {
        "reading_id": "bigint",
        "tag": "string",
        "dt": "timestamp_ntz",
        "raw_value": "string",
        "received_at": "timestamp_ntz",
    },
    "batch_reports": STORED_REPORT_SCHEMA,
    "legacy_reports": {
        name: dtype
        for name, dtype in STORED_REPORT_SCHEMA.items()
        if not name.endswith(ROLLUPS)
    },
    "staged_reports": {
        "run_id": "bigint",
        "behind_batch": "bigint",
        "front_batch": "bigint",
        **{
            name: _WIDENED_TYPES.get(dtype, dtype)
            for name, dtype in WRITTEN_REPORT_SCHEMA.items()
            if name != "behind_count" and not name.startswith("behind_zl_")
        },
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
