"""Test helpers for inspecting Spark plans and I/O metrics, and for injecting job failures."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stop(*_: object) -> None:
    """Raise `OSError` to simulate the job being killed at the patched step."""
    raise OSError("stopped")


def get_source_files(df: DataFrame) -> set[str]:
    """Return the files that the rows of a simple scan were read from."""
    return {path for (path,) in df.select(F.input_file_name()).collect()}


def collect_scan_metrics(df: DataFrame) -> Counter[str]:
    """Re-execute the query and return the total files read and rows decoded by its scans."""
    return collect_plan_metrics(df, "FileSourceScanExec", "numFiles", "numOutputRows")


def collect_plan_metrics(
    df: DataFrame, operator: str, *metric_names: str
) -> Counter[str]:
    """Re-execute the query and sum the named metrics across physical operators of the given type."""
    (df := df.select("*")).collect()
    totals = Counter()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        node_type, children = node.getClass().getSimpleName(), node.children()
        nodes += [children.apply(n) for n in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == operator:
            totals.update(
                {name: node.metrics().apply(name).value() for name in metric_names}
            )
    return totals


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each planned hash-partitioned shuffle. `df` must not have been executed yet."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
    ]


def measure_bytes_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the bytes `job` reads from all files, including footers and commits. Nothing else may run concurrently."""
    get_statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics
    bytes_before = sum(stats.getBytesRead() for stats in get_statistics())
    job()
    return sum(stats.getBytesRead() for stats in get_statistics()) - bytes_before
