-- uses: channel_samples
WITH deviations AS (
    SELECT line_id, station, dt, reading - standard AS d
    FROM channel_samples
    WHERE metric = 'zk' AND side = 'op' AND valid_reading IS NOT NULL
),
shifted AS (
    SELECT line_id, d, lag::INT AS lag_seconds, dt + to_seconds(lag) AS dt
    FROM deviations, generate_series(0, 600, 10) lags(lag)
    WHERE station = 'front'
),
correlations AS (
    SELECT line_id, lag_seconds, count(*) AS pair_count,
           CASE WHEN least(stddev_pop(f.d), stddev_pop(b.d)) >= 1e-6 THEN corr(f.d, b.d) END AS correlation
    FROM shifted f
    JOIN deviations b USING (line_id, dt)
    WHERE b.station = 'behind'
    GROUP BY ALL
    HAVING count(*) >= 30
),
ranked AS (SELECT *, correlation >= max(correlation) OVER (PARTITION BY line_id) - 1e-9 AS is_top FROM correlations)
SELECT * EXCLUDE (is_top),
       coalesce(lag_seconds = min(lag_seconds) FILTER (is_top) OVER (PARTITION BY line_id), false) AS is_best
FROM ranked
