-- uses: channel_samples
WITH deviations AS (
    SELECT *, (reading - standard) / ((usl - lsl) / 2) AS d
    FROM channel_samples WHERE valid_reading IS NOT NULL AND usl > lsl
)
SELECT line_id, (dt - INTERVAL 510 MINUTE)::DATE AS production_day, station, metric, side,
       count(*) AS sample_count, count(DISTINCT batch) AS batch_count,
       avg((reading BETWEEN lsl AND usl)::INT) AS pass_rate,
       CASE WHEN stddev_pop(d) >= 1e-6 THEN 1 / (3 * stddev_pop(d)) END AS pp,
       CASE WHEN stddev_pop(d) >= 1e-6 THEN (1 - abs(avg(d))) / (3 * stddev_pop(d)) END AS ppk
FROM deviations
GROUP BY ALL
