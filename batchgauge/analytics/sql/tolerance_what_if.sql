-- uses: channel_samples
WITH batches AS (
    SELECT line_id, batch, spec, station, metric, tolerance_percent, count(*) AS valid,
           count(*) FILTER (abs(reading - (usl + lsl) / 2) <= tolerance_percent / 100 * (usl - lsl) / 2 + 1e-9)
               AS passed
    FROM channel_samples, unnest([50, 75, 100, 125, 150]) percents(tolerance_percent)
    WHERE valid_reading IS NOT NULL AND spec IS NOT NULL
    GROUP BY ALL
)
SELECT spec, station, metric, tolerance_percent, sum(valid)::BIGINT AS valid_count, sum(passed)::BIGINT AS pass_count,
       sum(passed) / sum(valid) AS pass_rate, count(*) AS batch_count,
       count(*) FILTER (passed = valid) AS clean_batch_count
FROM batches
GROUP BY ALL
