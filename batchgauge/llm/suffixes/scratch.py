"""Temporary storage for a long job's intermediate tables, deleted as soon as they are no longer needed."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from batchgauge.session import resolve_output_dir, clone_session

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A single row can be several megabytes, so check the row group size from the first row on.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "64",
    "parquet.enable.dictionary": "false",
}


class ScratchSpace:
    """Context manager for temporary Parquet tables under the shared directory. Remaining tables are deleted on exit.

    Tables are computed in a separate session, which deletes each step's shuffle files once its table is written.
    `conf` provides additional settings for that session.
    """

    def __init__(
        self, spark: SparkSession, conf: Mapping[str, str] | None = None
    ) -> None:
        self._home = spark
        self._spark = clone_session(spark, {**_SHUFFLE_CLEANUP_CONF, **(conf or {})})
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._paths)

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, so that the data survives executor loss."""
        path = resolve_output_dir(self._home)
        view_name = f"scratch_{uuid.uuid4().hex}"
        if df.sparkSession is not self._spark:
            df.createGlobalTempView(view_name)
            df = self._spark.table(
                f"{self._spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
            self._spark.catalog.dropGlobalTempView(view_name)
        df.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(path)
        stored_df = self._spark.read.schema(df.schema).parquet(path)
        self._paths[stored_df] = path
        return stored_df

    def keep(self, df: DataFrame) -> DataFrame:
        """Store a DataFrame without deleting it on exit, and return it in the caller's session."""
        return self._home.read.schema(df.schema).parquet(
            self._paths.pop(self.store(df))
        )

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`."""
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        for table in tables:
            path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
                self._paths.pop(table)
            )
            path.getFileSystem(hadoop_conf).delete(path, True)
