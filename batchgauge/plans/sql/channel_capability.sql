-- uses: channel_samples
WITH moments AS (
    SELECT line_id, station, batch, metric, side, standard, lsl, usl,
           round_even(avg(valid_reading) * 1e4, 0) / 1e4 AS mean,
           CASE WHEN min(valid_reading) = max(valid_reading) THEN 0 ELSE stddev_pop(valid_reading) END AS sigma
    FROM channel_samples
    GROUP BY ALL
)
SELECT line_id, station, batch, metric, side, mean, sigma,
       round_even((usl - lsl) / (6 * nullif(sigma, 0)) * 1e4, 0) / 1e4 AS cp,
       round_even((mean - (usl + lsl) / 2) * 1e4, 0) / 1e4 + 0.0 AS ca,
       round_even((cp - abs(mean - standard) / (3 * nullif(sigma, 0))) * 1e4, 0) / 1e4 + 0.0 AS cpk
FROM moments
