"""Build target records and compute the second at which each one anchors to the sensor history.

Records are not matched by interval overlap. Each anchors to a single sensor row, and only if that row has the same
spec: a front record at its start time, a behind record at its midpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchgauge.functions.clock import epoch_second, midpoint_second
from batchgauge.functions.signals import clean_spec
from batchgauge.functions.sql import all_not_null, named_columns, record
from batchgauge.operators.line_starts import DATA_SKIPPING_COLUMNS

IS_COMPLETE = (
    f"({all_not_null('line_id', 'start_time', 'end_time', 'zk_standard', 'spec')}"
    " AND (station = 'behind' OR zl_standard IS NOT NULL))"
)
ANCHOR_SECOND = f"if(station = 'front', {epoch_second('start_time')}, {midpoint_second('start_time', 'end_time')})"
HAS_TARGET = "(station = 'front' OR zk_standard > 0)"


def target_records(front: DataFrame, behind: DataFrame) -> DataFrame:
    """Union both standards tables and add `station`. The behind station has no weight readings or weight target."""
    common_columns = [
        "id",
        "line_no AS line_id",
        "start_time",
        "end_time",
        "spec",
        "std2 AS zk_standard",
    ]
    common_columns += [
        column
        for column in DATA_SKIPPING_COLUMNS
        if column in front.columns and column in behind.columns
    ]
    return front.selectExpr(
        "'front' AS station", *common_columns, "std1 AS zl_standard"
    ).unionByName(
        behind.selectExpr("'behind' AS station", *common_columns),
        allowMissingColumns=True,
    )


def select_anchor_candidates(
    records: DataFrame, spec_pattern: str | None = None
) -> DataFrame:
    """Deduplicate valid records by line, station, anchor `second` and spec, keeping the latest end, then highest id."""
    candidate = record(
        second="second",
        expires=epoch_second("end_time"),
        id="id",
        zl_standard="zl_standard",
        zk_standard="zk_standard",
    )
    return (
        records.filter(f"{IS_COMPLETE} AND {HAS_TARGET}")
        .select(
            "line_id",
            "station",
            *named_columns(
                second=ANCHOR_SECOND,
                spec=f"if(station = 'front', {clean_spec('spec', spec_pattern)}, spec)",
                record=candidate,
            ),
        )
        .groupBy("line_id", "station", "second", "spec")
        .agg(*named_columns(record="max(record)"))
    )
