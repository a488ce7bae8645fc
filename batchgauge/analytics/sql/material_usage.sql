-- uses: front_standards_attach
WITH timed AS (
    SELECT *, date_diff('second', dt, lead(dt) OVER (PARTITION BY line_id ORDER BY dt)) AS gap,
           line_velocity_real * CASE WHEN gap <= 60 THEN gap ELSE 1 END / 60 AS length,
           front_zl_standard > 0 AND front_zl_op > 0 AND front_zl_mc > 0 AS weighed
    FROM (SELECT DISTINCT * FROM sensor_samples)
    JOIN front_standards_attach USING (line_id, dt)
)
SELECT line_id, (dt - INTERVAL 510 MINUTE)::DATE AS production_day, spec, sum(length) AS metres,
       coalesce(sum(length) FILTER (weighed), 0) AS weighed_metres,
       coalesce(sum(length * (front_zl_op + front_zl_mc)) FILTER (weighed), 0) AS used_weight,
       coalesce(sum(length * 2 * front_zl_standard::DOUBLE) FILTER (weighed), 0) AS target_weight,
       used_weight / nullif(target_weight, 0) AS usage_ratio
FROM timed
WHERE spec IS NOT NULL AND status AND top_extruder_velocity > 5 AND line_velocity_real > 0
GROUP BY line_id, production_day, spec
