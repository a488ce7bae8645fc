"""Spark session helpers and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

BROADCAST_BYTES = 32 * 2**20

# This many sensor rows use about 100 MB in a sort or hash table.
ROWS_PER_TASK = 2**19

# Aggregate expression that overestimates table size, since JSON encodes each value as text with its column name.
SIZE_IN_BYTES_EXPR = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"

_OBSERVATION_WAIT_SECONDS = 5

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates more classes than the default codegen cache holds, which would force recompiling every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_DEFAULT_CONF = {
    # Sensor files hold about 200,000 rows per MB, so much smaller splits than usual give a task enough work.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A single payload can be a megabyte of text.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the plant's tables. The tuning settings do not affect results."""
    builder = SparkSession.builder.appName("batchgauge").config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name in _DEFAULT_CONF.keys() - spark.conf.getAll.keys():
        spark.conf.set(name, _DEFAULT_CONF[name])
    return spark


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session with the same configuration plus `conf` overrides, leaving the original unchanged."""
    new_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **conf}.items():
        if new_session.conf.get(name, None) != value:
            new_session.conf.set(name, value)
    return new_session


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="batchgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, chosen: str | None = None) -> str:
    """Return the given output directory, or a unique path under the checkpoint directory if none is given."""
    return chosen or f"{get_checkpoint_dir(spark)}/batchgauge-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a reused DataFrame to shared storage, where it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, list]:
    """Checkpoint a DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_columns = (
        F.expr(expr).alias(f"figure{n}") for n, expr in enumerate(agg_exprs)
    )
    materialized_df = materialize(rows.observe(observation, *metric_columns))
    # Observed metrics arrive as listener events, which an overloaded driver may drop. Time out to avoid hanging.
    deadline = time.monotonic() + _OBSERVATION_WAIT_SECONDS
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return materialized_df, list(observation.get.values())
        time.sleep(0.002)
    return materialized_df, list(materialized_df.selectExpr(*agg_exprs).first())


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Use instead of `materialize` between loop iterations.

    A checkpoint inherits its plan's size estimate, and each join multiplies estimates. In a loop, the number of
    digits would double every iteration until query planning stalls. Parquet files give the optimizer an actual size.
    """
    path = resolve_output_dir(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_capped_partition_count(spark: SparkSession, per_core: int) -> int:
    """Return the session's shuffle partition count, capped at `per_core` partitions per core."""
    return min(
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
        per_core * spark.sparkContext.defaultParallelism,
    )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit partition discovery to one task per core, unless its parallelism is already configured.

    By default Spark launches a task per directory, which costs far more than listing a date partition's few files.
    """
    if spark.conf.get(LISTING_PARALLELISM, None) is not None:
        yield
        return
    spark.conf.set(LISTING_PARALLELISM, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(LISTING_PARALLELISM)


def fits_one_task(row_count: int) -> bool:
    """Return whether `row_count` sensor rows fit in a single task."""
    return row_count <= ROWS_PER_TASK


def repartition_by_row_count(
    rows: DataFrame, row_count: float, *keys: str
) -> DataFrame:
    """Repartition by `keys` into enough partitions for a stage that holds `row_count` rows in total.

    Spark sizes tasks by compressed bytes, which understates highly compressible sensor data, and never exceeds the
    configured shuffle partition count.
    """
    num_partitions = ceil(row_count / ROWS_PER_TASK)
    num_cores = get_capped_partition_count(rows.sparkSession, per_core=1)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > num_cores
        else rows.repartition(*keys)
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits for expensive per-row processing.

    Spark divides even a small file into one split per core, but a split is empty unless a row group starts in it.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores, key)
    )


@contextmanager
def alongside(
    spark: SparkSession, *jobs: Callable[[], object]
) -> Iterator[list[Future]]:
    """Run independent Spark jobs concurrently with the `with` block. On exit, wait for them and propagate errors."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        yield futures
        for future in futures:
            future.result()


def is_broadcastable(size: int) -> bool:
    """Return whether a size measured with `SIZE_IN_BYTES_EXPR` is within the broadcast threshold."""
    return size <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Broadcast a materialized DataFrame if small enough per `SIZE_IN_BYTES_EXPR`; otherwise hint a sort-merge join."""
    if size is None:
        (size,) = rows.selectExpr(SIZE_IN_BYTES_EXPR).first()
    return F.broadcast(rows) if is_broadcastable(size) else rows.hint("merge")


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Prepare a lookup table with one row per key for a join on potentially skewed keys, such as lines or specs.

    Small tables are broadcast. For larger ones, materializing enables Spark's skew join optimization, which does
    not apply while one side of the join is still an aggregation.
    """
    materialized_df, (size,) = materialize_with_metrics(rows, SIZE_IN_BYTES_EXPR)
    return broadcast_if_small(materialized_df, size)
