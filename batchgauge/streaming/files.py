"""Read input tables as streaming Parquet file sources."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from batchgauge.schemas import TABLE_SCHEMAS, to_ddl
from batchgauge.sources.plant import table_path


@dataclass(frozen=True)
class Arrivals:
    """A stream's source directory (the input table's path by default) and maximum number of files per micro-batch."""

    folder: str | None = None
    files_per_increment: int = 200

    def stream(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        """Return a streaming DataFrame for the input table `name`."""
        return stream_files(
            spark,
            self.folder or table_path(data_dir, name),
            name,
            self.files_per_increment,
        )


DEFAULT_FILE_SOURCE = Arrivals()


def stream_files(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int
) -> DataFrame:
    """Stream files from a directory, oldest first, using the declared schema of the input table `name`.

    The path may also be a single file. Spark accepts that only as a glob, so every path is converted to one.
    """
    parent, separator, basename = re.sub(
        r"[\\*?{}\[\],]", r"\\\g<0>", path.rstrip("/")
    ).rpartition("/")
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # By default Spark skips files that are a week older than the newest, such as those restored from a backup.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{parent}{separator}{{{basename}}}"
    )
