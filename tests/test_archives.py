"""Tests for loading date-partitioned archives and refreshing from them. The malformed payloads are synthetic."""

from __future__ import annotations

from functools import partial
from itertools import product
from pathlib import Path

import pytest

from batchgauge import ReportSettings
from batchgauge.functions.clock import DAY, HOUR
from batchgauge.operators.resume import ResumeScan
from batchgauge.plans import refresh
from batchgauge.plans.archiving import (
    archived_payload_refresh,
    archived_sensor_refresh,
    dated_input_archive,
)
from batchgauge.plans.inputs import open_report, read_catalogs, read_frame, read_records
from batchgauge.schemas import STAT_COLUMNS, TABLE_SCHEMAS
from batchgauge.session import clone_session
from batchgauge.sources.archive import Archive
from batchgauge.sources.table import Table
from tests.builders import (
    CATALOGS,
    at,
    make_dataframe,
    make_payload,
    make_response,
    collect_sorted_rows,
    sample,
    make_standard,
    stored,
    write_input_tables,
)
from tests.comparison import assert_same_rows
from tests.probes import measure_bytes_read, collect_scan_metrics, stop

UNTRIMMED = ReportSettings(trim_buckets=0)
SPAN_COLUMNS = ("behind_start_datetime", "behind_end_datetime")
WIDTH_TARGET_INDEX = STAT_COLUMNS.index("front_zk_standard")

PAYLOADS = [
    make_payload(1, -DAY, 5, "<html>busy"),
    make_payload(2, 0, 9, None, line_code=""),
    make_payload(3, 0, 9, "{}", line_code="größer/=%"),
    make_payload(4, 0, 9, "{}"),
    make_payload(5, DAY, 0, "é"),
]
RECORDS = [
    make_standard("old", -DAY, 0, plan_no="p"),
    make_standard("no start", 0, 9, start_time=None),
    make_standard("twin", 0, 9),
    make_standard("other twin", 0, 9),
    make_standard("no line", 0, 9, line_no=None, spec=None),
]


def test_overlapping_and_retried_loads_are_idempotent_and_preserve_other_partitions(
    spark, tmp_path, monkeypatch
):
    def load(row_slice):
        input_dir = write_input_tables(
            tmp_path / "in",
            tag_payloads=PAYLOADS[row_slice] * 2,
            front_standards=RECORDS[row_slice],
        )
        return dated_input_archive(spark, input_dir, str(output_dir))

    output_dir = tmp_path / "out"
    load(slice(0, 3))
    oldest_partition_files = set(output_dir.glob("*/data/plant_date=2022-03-12/**/*"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_publish", stop)
        load(slice(1, 5))
    assert Archive(spark, str(output_dir), "tag_payloads").read().count() == 3

    load(slice(1, 5))
    files = set(output_dir.rglob("*"))
    counts = load(slice(0, 5)).groupBy("source").sum("row_count")
    assert sorted(counts.collect()) == [("front_standards", 5), ("tag_payloads", 5)]
    assert (
        set(output_dir.rglob("*")) == files
        and set(output_dir.glob("*/data/plant_date=2022-03-12/**/*"))
        == oldest_partition_files
    )
    for name, rows in (("tag_payloads", PAYLOADS), ("front_standards", RECORDS)):
        assert_same_rows(
            Archive(spark, str(output_dir), name).read().select(*TABLE_SCHEMAS[name]),
            make_dataframe(spark, name, rows),
        )


def test_compacts_only_closed_partitions_with_multiple_loads(spark, tmp_path):
    loads = [[-DAY, 0], [10, DAY], [DAY + 10]]
    for starts in loads:
        records = [make_standard(str(start), start, start) for start in starts]
        payloads = [make_payload(start, start, start, "{}") for start in starts]
        input_dir = write_input_tables(
            tmp_path / "in", front_standards=records, tag_payloads=payloads
        )
        dated_input_archive(
            spark, input_dir, f"{tmp_path}/out", compact=starts is loads[-1]
        )

    for name in ("front_standards", "tag_payloads"):
        archive = Archive(spark, f"{tmp_path}/out", name)
        assert collect_scan_metrics(archive.read()) == {
            "numFiles": 4,
            "numOutputRows": 5,
        }
        assert [
            "=2022-03-13/" in path
            for (path,) in archive.table.superseded_files().collect()
        ] == [True, True]


def test_date_range_and_undated_reads_prune_other_partitions(spark, tmp_path):
    records = [
        *RECORDS,
        *(make_standard(f"day {day}", day * DAY, day * DAY) for day in range(1, 9)),
    ]
    archive = Archive(spark, str(tmp_path), "front_standards").add(
        make_dataframe(spark, "front_standards", records)
    )
    assert collect_scan_metrics(archive.between(at(0).date(), at(DAY).date())) == {
        "numFiles": 2,
        "numOutputRows": 4,
    }
    assert collect_scan_metrics(archive.undated()) == {
        "numFiles": 1,
        "numOutputRows": 1,
    }
    assert collect_sorted_rows(archive.undated(), "id") == [("no start",)]


@pytest.mark.parametrize("job", [archived_payload_refresh, archived_sensor_refresh])
def test_refresh_requires_only_incremental_input(spark, tmp_path, job):
    def run_refresh(run_id, seconds, spec_change_second, **tables):
        rows = [
            sample(second, "AB"[second >= spec_change_second]) for second in seconds
        ]
        tables |= {
            "sensor_samples": rows,
            "tag_payloads": [
                make_payload(run_id, seconds[0], seconds[-1], make_response(*rows))
            ],
        }
        changes = job(
            spark,
            write_input_tables(tmp_path / str(run_id), **CATALOGS, **tables),
            f"{tmp_path}/out",
            UNTRIMMED,
        )
        return collect_sorted_rows(
            changes.selectExpr("*", f"metric_figures[{WIDTH_TARGET_INDEX}] AS target"),
            *SPAN_COLUMNS,
            "action",
            "target",
        )

    target = make_standard("f", -50, 500, std2=301.0)
    assert run_refresh(1, range(-50, 20, 10), 40, front_standards=[target]) == [
        (at(-50), at(10), "insert", 301)
    ]
    assert run_refresh(2, range(10, 70, 10), 40) == [
        (at(-50), at(30), "update", 301),
        (at(40), at(60), "insert", 300),
    ]


def test_refresh_bytes_read_do_not_grow_with_history(spark, tmp_path):
    # Disable vectored reads because they bypass the file system's byte counters.
    metered_spark = clone_session(
        spark, {"parquet.hadoop.vectored.io.enabled": "false"}
    )

    def run_sample_refresh(input_dir, output_dir, archive_dir):
        inputs = (
            read_frame(metered_spark, input_dir, archive_dir),
            read_records(metered_spark, input_dir, archive_dir),
        )
        target = open_report(metered_spark, input_dir, output_dir)
        return refresh.refresh_from_samples(
            target, *inputs, *read_catalogs(metered_spark, input_dir), UNTRIMMED
        )

    def measure_refresh_bytes(months):
        noons = [12 * HOUR - 30 * DAY * month for month in range(months, -1, -1)]
        daily_samples = [
            [
                sample(noon + second, front_zk_op=300 + second / 1e3)
                for second in range(200)
            ]
            for noon in noons
        ]
        tables = {
            "sensor_samples": [row for rows in daily_samples for row in rows],
            "tag_payloads": [
                make_payload(noon, noon, noon + 199, make_response(*rows))
                for noon, rows in zip(noons, daily_samples)
            ],
            "front_standards": [
                make_standard(f"{noon}", noon, noon + 199) for noon in noons
            ],
            "behind_standards": [
                make_standard(f"{noon}", noon, noon + 199) for noon in noons
            ],
        }
        input_dir = write_input_tables(tmp_path / f"in {months}", **CATALOGS)
        archive_dir = f"{tmp_path}/archives {months}"
        for name, rows in tables.items():
            Archive(spark, archive_dir, name).add(make_dataframe(spark, name, rows))
        report_df = make_dataframe(
            spark,
            "batch_reports",
            [stored(pk, noon, noon + 50) for pk, noon in enumerate(noons)],
        )

        for job_index, job in enumerate(
            [
                partial(refresh.report_refresh_job, metered_spark, settings=UNTRIMMED),
                run_sample_refresh,
            ]
        ):
            output_dir, changes = f"{tmp_path}/out {months} {job_index}", []
            open_report(spark, input_dir, output_dir).rewrite(report_df)
            yield measure_bytes_read(
                spark,
                lambda: changes.extend(
                    job(input_dir, output_dir, archive_dir=archive_dir).collect()
                ),
            )
            assert [change.action for change in changes] == ["update"]

    one_month_bytes = list(measure_refresh_bytes(1))
    two_year_bytes = list(measure_refresh_bytes(24))
    assert two_year_bytes == pytest.approx(one_month_bytes, rel=0.02)
    assert len(list(Path(tmp_path, "archives 24").rglob("*.parquet"))) == 4 * 25


def test_large_load_writes_one_file_per_date_and_scan_decodes_only_lines_in_range(
    spark, tmp_path
):
    line_days = enumerate(product(range(101), range(0, 4 * DAY, DAY)))
    payloads_df = make_dataframe(
        spark,
        "tag_payloads",
        [
            make_payload(n, day, day + 9, "{}", f"L{line}")
            for n, (line, day) in line_days
        ],
    )
    archive = (
        Archive(spark, str(tmp_path), "tag_payloads").add(payloads_df).add(payloads_df)
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == 4
    assert_same_rows(archive.read().select(*TABLE_SCHEMAS["tag_payloads"]), payloads_df)

    # Even lines resume on the first day and odd lines on the last. Line L100 has no resume point.
    resume_times = {line: at(line % 2 * 3 * DAY + 12 * HOUR) for line in range(100)}
    resume_points = [
        {"line_id": line, "line_code": f"L{line}", "resume_at": start}
        for line, start in resume_times.items()
    ]
    scan = ResumeScan(
        make_dataframe(
            spark,
            {"line_id": "bigint", "line_code": "string", "resume_at": "timestamp_ntz"},
            resume_points,
        )
    )
    assert_same_rows(scan.payloads(archive.read()), scan.payloads(payloads_df))
    assert collect_scan_metrics(scan.payloads(archive.read())) == {
        "numFiles": 4,
        "numOutputRows": 51 * 4 + 50,
    }
