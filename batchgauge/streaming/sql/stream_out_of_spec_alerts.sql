WITH targeted AS (
    SELECT r.*, s.std1::DOUBLE AS weight, s.std2::DOUBLE AS width
    FROM (SELECT DISTINCT * FROM sensor_samples) r
    JOIN front_standards s ON s.line_no = r.line_id AND s.spec = r.front_norm_name
     AND r.dt BETWEEN s.start_time AND s.end_time
    WHERE status AND top_extruder_velocity > 5 AND std1 > 0 AND std2 > 0
    QUALIFY row_number() OVER (PARTITION BY line_id, dt ORDER BY start_time DESC, id DESC) = 1
)
SELECT line_id, channel, date_trunc('minute', dt) AS minute_start, count(*) AS checked_count,
       count(*) FILTER (if(contains(channel, 'zl'), abs(reading - weight) > 0.03 * weight + 1e-9,
                           abs(reading - width) > if(width >= 400, 10, 4))) AS failed_count
FROM targeted
UNPIVOT (reading FOR channel IN (front_zl_op, front_zl_mc, front_zk_op, front_zk_mc))
GROUP BY ALL
HAVING checked_count >= 5 AND 2 * failed_count > checked_count
