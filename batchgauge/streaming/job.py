"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchgauge.session import alongside
from batchgauge.streaming.increments import IncrementalTable


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in `output_dir` and resumes from there on restart.

    Attributes:
        compact_every: Number of micro-batches between automatic compactions of the closed date partitions.
    """

    output_mode = "append"
    compact_every = 240

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `absorb`."""
        return stream

    @abstractmethod
    def absorb(self, batch_df: DataFrame, micro_batch: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent, even when retried after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def compact(self) -> dict[str, list[date]]:
        """Compact every table's closed dates and return them keyed by table path. The stream must not be running."""
        compaction_jobs = {
            incremental_table.table.path: incremental_table.compact
            for incremental_table in self._increments()
        }
        if not compaction_jobs:
            return {}
        with alongside(self.spark, *compaction_jobs.values()) as futures:
            return {
                path: future.result()
                for path, future in zip(compaction_jobs, futures, strict=True)
            }

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with the given trigger, such as `processingTime="1 minute"`."""
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                f"{self.output_dir}/progress/{type(self).__name__}",
            )
            .foreachBatch(self._take)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No data has arrived yet. Create the tables with an empty micro-batch whose ID precedes the stream's first.
            self.absorb(
                self.spark.createDataFrame([], self.prepare(stream).schema),
                micro_batch=-1,
            )
            return self.result()

    def _take(self, batch_df: DataFrame, micro_batch: int) -> None:
        # Spark only replays the latest micro-batch. Older IDs would be mistaken for replays and their rows dropped.
        if any(table.holds(micro_batch + 1) for table in self._increments()):
            raise RuntimeError(
                f"The tables in {self.output_dir} are ahead of the stream's progress; use a new folder"
            )
        self.absorb(batch_df, micro_batch)
        if (micro_batch + 1) % self.compact_every == 0:
            self.compact()

    def _increments(self) -> list[IncrementalTable]:
        return [
            member
            for member in vars(self).values()
            if isinstance(member, IncrementalTable)
        ]
