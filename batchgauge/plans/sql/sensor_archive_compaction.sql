SELECT line_id, dt::DATE AS sample_date, count(*) AS source_rows, count(DISTINCT dt) AS row_count,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM sensor_samples
GROUP BY ALL
