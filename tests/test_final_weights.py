"""Tests for production lines that also measure weight at the cutting station."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from batchgauge import ReportSettings
from batchgauge.operators.report import select_final_weights
from batchgauge.plans.archiving import archived_sensor_refresh
from batchgauge.plans.quality import batch_quality_report
from batchgauge.plans.refresh import report_refresh_job
from batchgauge.schemas import FINAL_WEIGHTS, TABLE_SCHEMAS
from batchgauge.sources.table import Table
from tests.builders import (
    CATALOGS,
    make_arrow_table,
    make_payload,
    make_response,
    collect_sorted_rows,
    sample,
    make_standard,
    write_input_tables,
)

UNTRIMMED = ReportSettings(trim_buckets=0)

# The target derived from the batch is 2, so its tolerance limits are 1.94 and 2.06 and its validity limits 1.9 and 2.1.
FINAL_WEIGHT_SAMPLES = [
    sample(10 * n, behind_zl_op=weight, behind_zl_mc=2.0)
    for n, weight in enumerate([2.0, 2.08, 1.92, 2.5, 1.5, 2.0])
]
COLUMNS = (
    "line_id",
    "behind_count",
    "behind_zl_standard",
    "behind_zl_qualified_count_op",
    "behind_zl_valid_count_op",
)


@pytest.mark.parametrize("job", [report_refresh_job, archived_sensor_refresh])
def test_refresh_populates_final_weights_and_ignores_station_weight_target(
    spark, tmp_path, job
):
    weight_tags = [
        {"tag": channel, "line_code": "L1", "column_name": channel}
        for channel in FINAL_WEIGHTS
    ]
    tables = CATALOGS | {
        "tag_catalog": CATALOGS["tag_catalog"] + weight_tags,
        "tag_payloads": [make_payload(1, 0, 59, make_response(*FINAL_WEIGHT_SAMPLES))],
        "behind_standards": [make_standard("b", 0, 60, std1=9.0)],
    }
    input_dir = write_input_tables(tmp_path, **tables)
    schema = TABLE_SCHEMAS["sensor_samples"] | dict.fromkeys(FINAL_WEIGHTS, "double")
    pq.write_table(
        make_arrow_table(schema, FINAL_WEIGHT_SAMPLES),
        tmp_path / "sensor_samples.parquet",
    )
    job(spark, input_dir, f"{tmp_path}/out", UNTRIMMED)
    assert collect_sorted_rows(
        select_final_weights(Table(spark, f"{tmp_path}/out/batch_reports").read()),
        *COLUMNS,
    ) == [(1, 6, 2, 2, 4)]


def test_report_detects_final_weight_columns_present_only_in_newer_files(
    spark, tmp_path
):
    (samples_dir := tmp_path / "sensor_samples.parquet").mkdir()
    base_schema = TABLE_SCHEMAS["sensor_samples"]
    pq.write_table(
        make_arrow_table(base_schema, [sample(0, line_id=2)]), samples_dir / "0.parquet"
    )
    pq.write_table(
        make_arrow_table(
            base_schema | dict.fromkeys(FINAL_WEIGHTS, "double"), FINAL_WEIGHT_SAMPLES
        ),
        samples_dir / "1.parquet",
    )
    for name in ("front_standards", "behind_standards"):
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], []), tmp_path / f"{name}.parquet"
        )

    batch_quality_report(spark, str(tmp_path), f"{tmp_path}/out", UNTRIMMED)
    report_df = select_final_weights(
        Table(spark, f"{tmp_path}/out/quality_report").read()
    )
    assert collect_sorted_rows(report_df, *COLUMNS) == [
        (1, 6, 2, 2, 4),
        (2, 0, None, 0, 0),
    ]
