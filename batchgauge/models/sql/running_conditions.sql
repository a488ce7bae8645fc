-- uses: trimmed_samples, side_rollups
-- Each trimmed batch of `sensor_samples` with its Cpk and the conditions that it ran under.
WITH buckets AS (
    SELECT line_id, dt, line_velocity_real, top_extruder_velocity,
           count(*) FILTER (front_batch IS NULL) OVER so_far AS front_idle,
           count(*) FILTER (behind_batch IS NULL) OVER so_far AS behind_idle
    FROM resample_ten_seconds
    WINDOW so_far AS (PARTITION BY line_id ORDER BY dt)
),
samples AS (
    SELECT *, if(station = 'front', top_extruder_velocity, line_velocity_real) AS speed,
           if(station = 'front', front_idle, behind_idle) AS idle_so_far
    FROM trimmed_samples
    JOIN buckets USING (line_id, dt)
),
batches AS (
    SELECT line_id, station, batch, spec, count(*) AS bucket_count, avg(line_velocity_real) AS line_speed,
           avg(top_extruder_velocity) AS extruder_speed, avg(speed) AS own_speed,
           if(min(speed) = max(speed), 0, stddev_pop(speed) / avg(speed)) AS speed_swing,
           count(DISTINCT idle_so_far) - 1 AS stop_count, count(*) FILTER (NOT control) / count(*) AS manual_share,
           count(*) FILTER (zk_standard IS NULL) / count(*) AS untargeted_share
    FROM samples
    GROUP BY ALL
),
outcomes AS (
    SELECT line_id, station, batch, if(count(cpk_avg) = count(*), min(cpk_avg), NULL) AS worst
    FROM side_rollups
    GROUP BY ALL
)
SELECT line_id, station, batch, spec, bucket_count, if(bucket_count >= 30, worst, NULL) AS cpk, line_speed,
       extruder_speed, own_speed / avg(own_speed) OVER (PARTITION BY line_id, station, spec) AS relative_speed,
       speed_swing, stop_count, manual_share, untargeted_share
FROM batches
JOIN outcomes USING (line_id, station, batch)
