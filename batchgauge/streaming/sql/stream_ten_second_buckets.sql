WITH bucketed AS (SELECT DISTINCT time_bucket(INTERVAL 10 SECOND, dt) AS bucket, * FROM sensor_samples)
SELECT line_id, bucket AS dt, b.dt AS first_dt, * EXCLUDE (bucket, line_id, dt, control, status),
       coalesce(bool_or(b.control) OVER w, false) AS control, coalesce(bool_or(b.status) OVER w, false) AS status,
       coalesce(b.status AND top_extruder_velocity > 5, false) AS front_running,
       coalesce(b.status AND line_velocity_real > 5, false) AS behind_running
FROM bucketed b
WINDOW w AS (PARTITION BY line_id, bucket)
QUALIFY b.dt = min(b.dt) OVER w
