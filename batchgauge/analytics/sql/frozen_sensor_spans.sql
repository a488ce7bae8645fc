WITH readings AS (
    SELECT line_id, dt, channel, CASE WHEN status THEN reading END AS reading
    FROM (SELECT DISTINCT * FROM sensor_samples)
    UNPIVOT INCLUDE NULLS (
        reading FOR channel IN (front_zl_op, front_zl_mc, front_zk_op, front_zk_mc, behind_zk_op, behind_zk_mc)
    )
),
flagged AS (
    SELECT *, (reading = lag(reading) OVER w AND dt <= lag(dt) OVER w + INTERVAL 60 SECOND) IS NOT TRUE AS is_new
    FROM readings
    WINDOW w AS (PARTITION BY line_id, channel ORDER BY dt)
),
numbered AS (SELECT *, sum(is_new::INT) OVER (PARTITION BY line_id, channel ORDER BY dt) AS span FROM flagged)
SELECT line_id, channel, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS row_count, min(reading) AS frozen_value
FROM numbered
GROUP BY line_id, channel, span
HAVING last_dt >= first_dt + INTERVAL 120 SECOND
