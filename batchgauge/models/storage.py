"""Versioned storage paths for fitted models."""

from __future__ import annotations

from pyspark.sql import SparkSession

from batchgauge.sources.folder import Folder


def next_model_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the next unused `<output_dir>/models/<name>/<version>` path, so each fit preserves earlier versions."""
    model_dir = f"{output_dir}/models/{name}"
    latest_version = max(Folder(spark, model_dir).glob("[0-9]*"), default="0")
    return f"{model_dir}/{int(latest_version) + 1:06d}"
