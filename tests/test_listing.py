"""Tests that listing an archive with many partitions uses a bounded number of tasks."""

from __future__ import annotations

from batchgauge.functions.clock import DAY
from batchgauge.session import alongside
from batchgauge.sources.archive import Archive
from tests.builders import at, make_dataframe, make_standard


def test_partition_listing_uses_one_task_per_core_and_preserves_session_config(
    spark, tmp_path
):
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    records = [
        make_standard(str(day), day * DAY, day * DAY)
        for day in range(sc.defaultParallelism + 40)
    ]
    archive = Archive(spark, str(tmp_path), "front_standards").add(
        make_dataframe(spark, "front_standards", records)
    )

    def read_archive():
        sc.setJobGroup(tmp_path.name, "list an archive")
        return archive.read(at(0).date())

    with alongside(spark, read_archive) as (read_future,):
        assert read_future.result().count() == len(records)
    tracker = sc.statusTracker()
    (listing_job_id,) = tracker.getJobIdsForGroup(tmp_path.name)
    (stage_id,) = tracker.getJobInfo(listing_job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism
    assert spark.conf.getAll == original_conf
