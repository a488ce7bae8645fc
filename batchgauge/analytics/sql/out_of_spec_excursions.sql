-- uses: channel_samples
WITH outside AS (
    SELECT *, CASE WHEN valid_reading > usl THEN 'high' WHEN valid_reading < lsl THEN 'low' END AS direction,
           sample_no - row_number() OVER (PARTITION BY line_id, station, batch, metric, side, direction ORDER BY dt)
               AS stretch
    FROM channel_samples
    WHERE direction IS NOT NULL
)
SELECT line_id, station, batch, metric, side, min(dt) AS first_dt, max(dt) AS last_dt, spec, direction,
       count(*) AS bucket_count, if(direction = 'high', max(reading), min(reading)) AS peak_value
FROM outside
GROUP BY line_id, station, batch, metric, side, spec, direction, stretch
HAVING count(*) >= 3
