"""Streaming jobs that process historian payloads and readings."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from batchgauge.functions.clock import (
    epoch_second,
    floor_to,
    interval,
    from_epoch_second,
)
from batchgauge.functions.signals import VALUE_COLUMNS
from batchgauge.functions.sql import named_columns
from batchgauge.session import alongside, repartition_by_row_count, materialize
from batchgauge.sources import payloads
from batchgauge.sources.feed import settle_redeliveries, cast_readings
from batchgauge.sources.quarantine import Quarantine
from batchgauge.sources.table import Table
from batchgauge.streaming.increments import IncrementalTable, RevisionTable
from batchgauge.streaming.job import StreamJob


class PayloadIngest(StreamJob):
    """Decodes incoming payloads into `readings`, deduplicated by tag and second, keeping the highest `payload_id`.

    Rejected payloads and entries are quarantined and do not stop the stream.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, tags: DataFrame, lines: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self._lines, self._tags = lines, tags
        self.quarantine = Quarantine(spark, output_dir)
        deduplicate = partial(settle_redeliveries, delivery="payload_id")
        self.readings = IncrementalTable(
            spark, f"{output_dir}/readings", "dt", deduplicate, sort_by=["tag", "dt"]
        )

    def absorb(self, batch_df: DataFrame, micro_batch: int) -> None:
        parsed, entries = payloads.decode_payloads(
            payloads.parse_payloads(batch_df, self._lines), self._tags
        )
        with alongside(
            self.spark,
            *payloads.build_quarantine_jobs(parsed, entries, self.quarantine),
        ):
            self.readings.append(payloads.extract_readings(entries), micro_batch)

    def result(self) -> DataFrame:
        return self.readings.read()

    def compact(self) -> dict[str, list[date]]:
        return super().compact() | self.quarantine.compact()


class LatestTagValues(StreamJob):
    """Writes each tag's latest usable value to `latest_values`, the streaming equivalent of forward fill.

    State is bounded at one row per catalogued tag, so it is kept in Spark's state store.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output_dir: str, tags: DataFrame) -> None:
        super().__init__(spark, output_dir)
        self._tags = tags
        self.values = Table(spark, f"{output_dir}/latest_values")

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_usable = " OR ".join(f"{column} IS NOT NULL" for column in VALUE_COLUMNS)
        return (
            cast_readings(stream, self._tags)
            .groupBy("tag", "line_code", "column_name")
            .agg(
                *named_columns(
                    delivery_count="count(*)",
                    unusable_count=f"count_if(NOT ({is_usable}))",
                    last_heard="max(dt)",
                    newest=f"max(struct(dt, reading_id, {', '.join(VALUE_COLUMNS)})) FILTER (WHERE {is_usable})",
                )
            )
            .selectExpr(
                "* EXCEPT (newest)",
                "newest.dt AS value_dt",
                *(f"newest.{column}" for column in VALUE_COLUMNS),
            )
        )

    def absorb(self, batch_df: DataFrame, micro_batch: int) -> None:
        self.values.write(batch_df)

    def result(self) -> DataFrame:
        return self.values.read()


class TagWindows(StreamJob):
    """Aggregates each numeric tag's deduplicated readings over clock-aligned tumbling windows into `tag_windows`.

    Readings received more than `late_after` after their event time are written to `late_readings` instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        tags: DataFrame,
        window: timedelta = timedelta(minutes=5),
        late_after: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, output_dir)
        self._tags = tags
        self._window_start = from_epoch_second(
            floor_to(epoch_second("dt"), int(window.total_seconds()))
        )
        self._window_end = (
            f"{self._window_start} + {interval(window)} - INTERVAL 1 SECOND"
        )
        self._is_late = f"received_at > dt + {interval(late_after)}"
        self.late = IncrementalTable(
            spark,
            f"{output_dir}/late_readings",
            "received_at",
            lambda df: df.distinct(),
        )
        self.counted = IncrementalTable(
            spark, f"{output_dir}/counted_readings", "dt", self._settle
        )
        self.windows = RevisionTable(
            spark, f"{output_dir}/tag_windows", ["window_start", "tag"]
        )

    def absorb(self, batch_df: DataFrame, micro_batch: int) -> None:
        numeric_df = materialize(
            cast_readings(batch_df, self._tags).filter("number_value IS NOT NULL")
        )
        late_df = numeric_df.filter(self._is_late).select(*batch_df.columns)
        on_time_df = numeric_df.filter(f"NOT {self._is_late}").select(
            "tag", "dt", "reading_id", "number_value"
        )
        with alongside(
            self.spark, lambda: self.late.append(late_df.distinct(), micro_batch)
        ):
            self.counted.append(on_time_df, micro_batch)
            affected_windows = on_time_df.select(
                "tag", *named_columns(window_start=self._window_start)
            ).distinct()
            window_bounds = on_time_df.select(
                *named_columns(
                    dt=f"explode(array({self._window_start}, {self._window_end}))"
                )
            )
            summaries = self._summarize(self.counted.around(window_bounds))
            self.windows.append(
                summaries.join(affected_windows, ["tag", "window_start"], "left_semi"),
                micro_batch,
            )

    def result(self) -> DataFrame:
        return self.windows.read()

    @staticmethod
    def _settle(readings: DataFrame) -> DataFrame:
        # Repartition first: duplicates are rare, so map-side deduplication would only hold a whole split in memory.
        return settle_redeliveries(
            repartition_by_row_count(readings, readings.count(), "tag", "dt")
        )

    def _summarize(self, readings: DataFrame) -> DataFrame:
        return readings.groupBy(
            "tag", *named_columns(window_start=self._window_start)
        ).agg(
            *named_columns(
                reading_count="count(*)",
                mean_value="avg(number_value)",
                min_value="min(number_value)",
                max_value="max(number_value)",
                closing_value="max_by(number_value, dt)",
            )
        )
