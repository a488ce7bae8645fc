"""Builders for small input tables. All test rows are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from batchgauge.schemas import SIGNALS, TABLE_SCHEMAS, Schema, to_ddl

MIDNIGHT = datetime(2022, 3, 13)

# Catalogs for a single production line whose tag names match the signal names.
CATALOGS = {
    "line_catalog": [{"line_id": 1, "line_code": "L1"}],
    "tag_catalog": [
        {"tag": signal, "line_code": "L1", "column_name": signal} for signal in SIGNALS
    ],
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: int) -> datetime:
    """Return the timestamp `seconds` after `MIDNIGHT`."""
    return MIDNIGHT + timedelta(seconds=seconds)


def sample(
    second: int, spec: str | None = "A", line_id: int = 1, **values: object
) -> dict:
    """Build a sensor row with on-target default values."""
    return {
        "line_id": line_id,
        "dt": at(second),
        "front_norm_name": spec,
        "behind_norm_name": spec,
        **dict.fromkeys(("front_zl_op", "front_zl_mc"), 2.0),
        **dict.fromkeys(
            ("front_zk_op", "front_zk_mc", "behind_zk_op", "behind_zk_mc"), 300.0
        ),
        **dict.fromkeys(
            ("top_extruder_velocity", "line_velocity_real", "line_velocity_set"), 20.0
        ),
        "control": True,
        "status": True,
        **values,
    }


def make_standard(name: str, start: int, end: int, **values: object) -> dict:
    """Build a standard record whose targets match the `sample` defaults."""
    times = {"start_time": at(start), "end_time": at(end)}
    return {
        "id": name,
        "line_no": 1,
        **times,
        "std1": 2.0,
        "std2": 300.0,
        "spec": "A",
        **values,
    }


def make_payload(
    payload_id: int, start: int, end: int, text: str | None, line_code: str = "L1"
) -> dict:
    """Build a landing table row for a raw historian response."""
    times = {"slice_start": at(start), "slice_end": at(end), "fetched_at": at(end)}
    return {"payload_id": payload_id, "line_code": line_code, **times, "payload": text}


def make_response(*rows: dict, prefix: str = "", **extra_tags: dict) -> str:
    """Serialize sensor rows as a historian JSON response. Each tag is `prefix` followed by the signal name."""
    signals = [name for name in rows[0] if name not in ("line_id", "dt")]
    tags = {
        prefix + signal: {f"{row['dt']:%Y/%m/%d %H:%M:%S}": row[signal] for row in rows}
        for signal in signals
    }
    return json.dumps({"Result": tags | extra_tags})


def readings(
    entries: Iterable[tuple[str, int, str]], delays: Mapping[int, int] | None = None
) -> list[dict]:
    """Build feed rows from (tag, second, JSON text) tuples. `delays` maps an event's second to its arrival delay."""
    return [
        {"reading_id": reading_id, "tag": tag, "dt": at(second), "raw_value": raw_value}
        | {"received_at": at(second + (delays or {}).get(second, 0))}
        for reading_id, (tag, second, raw_value) in enumerate(entries)
    ]


def batch(start: int, end: int, line_id: int = 1, **values: object) -> dict:
    """Build a computed batch report row."""
    return {
        "line_id": line_id,
        "behind_start_datetime": at(start),
        "behind_end_datetime": at(end),
        **values,
    }


def stored(pk: int, start: int, end: int, **values: object) -> dict:
    """Build a stored batch report row with a primary key."""
    return {"pk": pk, "id": f"row-{pk}", **batch(start, end, **values)}


def make_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_dataframe(
    spark: SparkSession, schema: Schema | str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Build a DataFrame from rows. `schema` is either a schema or the name of an input table."""
    schema = TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_input_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as a sorted list of tuples."""
    return [
        tuple(row.values())
        for row in df.select(*columns).orderBy(*columns).toArrow().to_pylist()
    ]
