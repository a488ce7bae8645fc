"""Tests for the shared checkpoint directory, cloned sessions and concurrent jobs."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from batchgauge.session import (
    CHECKPOINT_DIR,
    SHUFFLE_PARTITIONS,
    alongside,
    materialize_with_metrics,
    clone_session,
    get_checkpoint_dir,
    ensure_parallelism,
)


def cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = cluster_session({CHECKPOINT_DIR: "hdfs:///shared"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(cluster_session({}))


def test_clone_session_does_not_modify_original_conf(spark):
    original_conf = spark.conf.getAll
    cloned_session = clone_session(spark, {SHUFFLE_PARTITIONS: "1"})
    assert cloned_session.conf.getAll == {**original_conf, SHUFFLE_PARTITIONS: "1"}
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("patience", [0, 60])
def test_metrics_are_returned_whether_or_not_observation_times_out(
    spark, monkeypatch, patience
):
    monkeypatch.setattr("batchgauge.session._OBSERVATION_WAIT_SECONDS", patience)
    df, metrics = materialize_with_metrics(spark.range(5), "count(*)", "max(id)")
    assert (df.count(), metrics) == (5, [5, 4])


def test_concurrent_job_error_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), alongside(spark, lambda: 1 / 0):
        pass


def test_single_row_group_is_repartitioned_despite_one_file_split_per_core(
    spark, tmp_path
):
    path = str(tmp_path / "rows")
    spark.range(0, 10_000, numPartitions=1).write.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    file_size = next(tmp_path.glob("rows/*.parquet")).stat().st_size
    df = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(file_size // cores + 1)}
    ).read.parquet(path)
    assert df.rdd.getNumPartitions() == cores
    assert (
        ensure_parallelism(df, "id")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == cores
    )
