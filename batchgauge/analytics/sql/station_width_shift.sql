-- uses: current_channels
WITH pairs AS (
    SELECT f.line_id, side, f.mean::DOUBLE - b.mean::DOUBLE AS shrink, f.ca::DOUBLE AS x, b.ca::DOUBLE AS y
    FROM current_channels f
    JOIN current_channels b USING (pk, metric, side)
    WHERE metric = 'zk' AND f.station = 'front' AND b.station = 'behind' AND shrink + x + y IS NOT NULL
)
SELECT line_id, side, count(*) AS batch_count, avg(shrink) AS mean_shrink,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM pairs
GROUP BY ALL
