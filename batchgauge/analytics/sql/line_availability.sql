WITH timed AS (
    SELECT *, date_diff('second', dt, lead(dt) OVER (PARTITION BY line_id ORDER BY dt)) AS gap,
           CASE WHEN gap <= 60 THEN gap ELSE 1 END AS duration,
           status AND top_extruder_velocity > 5 AS front_runs, status AND line_velocity_real > 5 AS behind_runs
    FROM (SELECT DISTINCT * FROM sensor_samples)
)
SELECT line_id, (dt - INTERVAL 510 MINUTE)::DATE AS production_day, sum(duration)::BIGINT AS observed_seconds,
       coalesce(sum(duration) FILTER (front_runs), 0)::BIGINT AS front_running_seconds,
       coalesce(sum(duration) FILTER (behind_runs), 0)::BIGINT AS behind_running_seconds,
       coalesce(sum(duration) FILTER (front_runs AND control), 0)::BIGINT AS auto_seconds,
       behind_running_seconds / observed_seconds AS availability,
       coalesce(sum(line_velocity_real * duration / 60) FILTER (behind_runs), 0) AS metres,
       sum(line_velocity_real * duration) FILTER (behind_runs AND line_velocity_set > 0)
           / sum(line_velocity_set * duration) FILTER (behind_runs AND line_velocity_set > 0) AS speed_attainment
FROM timed
GROUP BY line_id, production_day
