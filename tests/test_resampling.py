"""Test the Python memory footprint of bootstrap resampling."""

from __future__ import annotations

from batchgauge import ReportSettings
from batchgauge.analytics.resampling import SAMPLES_PER_CHUNK, resample_chunks
from batchgauge.plans.inputs import read_channel_segments
from tests.builders import sample, write_input_tables


def test_arrow_output_batch_size_is_bounded_for_many_short_production_batches(
    spark, tmp_path, monkeypatch
):
    input_dir = write_input_tables(
        tmp_path, sensor_samples=(sample(10 * n, "AB"[n % 2]) for n in range(300))
    )
    segments_df = read_channel_segments(
        spark, input_dir, ReportSettings(trim_buckets=0), "behind"
    )

    def map_in_arrow_on_driver(df, func, _):
        return list(func(iter(df.toArrow().combine_chunks().to_batches())))

    monkeypatch.setattr(type(segments_df), "mapInArrow", map_in_arrow_on_driver)
    record_batches = resample_chunks(segments_df, 500, SAMPLES_PER_CHUNK)
    assert sum(map(len, record_batches)) == 600
    assert max(batch["sums"].nbytes for batch in record_batches) <= 2**21
