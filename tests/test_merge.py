"""Tests for merging computed rows into the stored report."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from batchgauge.plans import maintenance
from batchgauge.schemas import TABLE_SCHEMAS
from batchgauge.sources.plant import read_table
from tests.builders import make_arrow_table, at, batch, stored, write_input_tables

START = "behind_start_datetime"
END = "behind_end_datetime"
HISTORY_SCHEMA = {
    "stored_pk": "bigint",
    "inserted_run_id": "bigint",
    "last_run_id": "bigint",
    "update_count": "bigint",
}


@pytest.mark.parametrize(
    ("job", "table"),
    [(maintenance.report_schema_evolution, "legacy_reports")],
)
def test_schema_drift_fails_before_writing_output(spark, tmp_path, job, table):
    input_dir = write_input_tables(tmp_path / "in")
    pq.write_table(
        make_arrow_table({**TABLE_SCHEMAS[table], "control_rate": "string"}, []),
        f"{input_dir}/{table}.parquet",
    )
    with pytest.raises(ValueError, match="control_rate is string"):
        job(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def merge_runs_sequentially(staged_rows, report_rows):
    """Merge the staged runs one at a time and return the inserted or updated rows."""
    candidate_rows = []
    for line_id in {row["line_id"] for row in staged_rows}:
        timestamped_rows = [
            row
            for row in report_rows
            if row["line_id"] == line_id and row[START] and row[END]
        ]
        latest_row = max(timestamped_rows, key=lambda row: row["pk"], default=None)
        latest_row = latest_row and {
            **latest_row,
            "stored_pk": latest_row["pk"],
            "update_count": 0,
        }
        candidate_rows += [latest_row] if latest_row else []
        for run_id in sorted({row["run_id"] for row in staged_rows}):
            rows = [
                row
                for row in staged_rows
                if (row["line_id"], row["run_id"]) == (line_id, run_id)
            ]
            rows.sort(key=lambda row: row[START])
            rows = [
                row for row in rows if not latest_row or row[START] >= latest_row[START]
            ]
            if (
                latest_row
                and rows
                and (
                    rows[0][START] == latest_row[START]
                    or rows[0][START] < latest_row[END]
                )
            ):
                first_row = rows.pop(0)
                if (
                    first_row[START] == latest_row[START]
                    and first_row[END] > latest_row[END]
                ):
                    latest_row.update(
                        {
                            name: value
                            for name, value in first_row.items()
                            if value is not None
                        }
                    )
                    latest_row.update(
                        last_run_id=run_id, update_count=latest_row["update_count"] + 1
                    )
            for row in rows:
                latest_row = {
                    **row,
                    "inserted_run_id": run_id,
                    "last_run_id": run_id,
                    "update_count": 0,
                }
                candidate_rows.append(latest_row)
    return [row for row in candidate_rows if "last_run_id" in row]
