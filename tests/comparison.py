"""Helpers for comparing Spark results with reference SQL results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles may differ by rounding error from summation order, and floats by one ULP.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"

    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        mismatches = _find_mismatched_rows(
            actual[name].combine_chunks(), expected[name].combine_chunks()
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} places, first\n"
            f"  actual   {actual.slice(mismatches[0], 1).to_pylist()}\n  expected {expected.slice(mismatches[0], 1).to_pylist()}"
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in scalar_fields])


def _find_mismatched_rows(actual: pa.Array, expected: pa.Array) -> np.ndarray:
    if pa.types.is_list(actual.type):
        length_mismatches = _find_mismatched_rows(
            pc.list_value_length(actual), pc.list_value_length(expected)
        )
        if len(length_mismatches):
            return length_mismatches
        return pc.list_parent_indices(actual).to_numpy()[
            _find_mismatched_rows(actual.flatten(), expected.flatten())
        ]

    actual_is_null, expected_is_null = (
        np.asarray(column.is_null()) for column in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        tolerance = 2e-7 if pa.types.is_float32(actual.type) else 1e-9
        equal = np.isclose(
            actual.fill_null(0).to_numpy(),
            expected.fill_null(0).to_numpy(),
            rtol=tolerance,
            atol=1e-11,
        )
    else:
        equal = np.asarray(pc.equal(actual, expected).fill_null(True))
    return np.flatnonzero((actual_is_null != expected_is_null) | ~equal)
