"""Test the physical plan properties required for scalability."""

from __future__ import annotations

import re

import pytest

from batchgauge import session
from batchgauge.operators.report import quality_report
from batchgauge.plans import ingest, quality, refresh
from batchgauge.plans.inputs import read_records


@pytest.fixture
def plans(spark, monkeypatch, capsys):
    """Return a function that captures the plan text of a DataFrame and its checkpointed intermediates."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def capture_plans(df):
        df.explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return capture_plans


def test_feed_to_report_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, awkward_plant, plans
):
    plan_text = plans(
        quality_report(
            ingest.feed_dense_frame(spark, awkward_plant),
            read_records(spark, awkward_plant),
        )
    )
    assert "Window" in plan_text
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_text
    )


def test_batch_runs_prunes_columns_and_aggregates_before_first_shuffle(
    spark, awkward_plant, plans
):
    plan_text = plans(quality.batch_runs(spark, awkward_plant))
    expected_schema = (
        "line_id:bigint,dt:timestamp_ntz,front_norm_name:string,behind_norm_name:string"
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_text) == [expected_schema]
    assert plan_text.index("partial_bit_or") < plan_text.index("hashpartitioning")


def test_resume_scan_pushes_down_both_time_predicates(spark, awkward_plant, plans):
    plan_text = plans(refresh.resume_sensor_scan(spark, awkward_plant))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(dt,.*LessThan\(dt,2026-01-01", plan_text
    )


@pytest.mark.parametrize(
    ("size", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookups_are_broadcast_only_below_size_threshold(
    spark, monkeypatch, plans, size, join
):
    monkeypatch.setattr(session, "BROADCAST_BYTES", 1000)
    assert join in plans(
        spark.range(10**9).join(session.prepare_lookup_table(spark.range(size)), "id")
    )
