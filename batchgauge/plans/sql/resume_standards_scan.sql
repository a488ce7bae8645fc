-- uses: resume_points
WITH records AS (
    SELECT 'front' AS station, id, line_no, start_time, end_time, std1, std2, spec
    FROM front_standards
    WHERE std1 IS NOT NULL
    UNION ALL
    SELECT 'behind', id, line_no, start_time, end_time, NULL, std2, spec FROM behind_standards
)
SELECT station, id, line_id, start_time AS dt, end_time AS control_end_dt,
       std1 AS zl_standard, std2 AS zk_standard, spec AS norm_name
FROM records
JOIN resume_points ON line_id = line_no
WHERE start_time >= resume_at - INTERVAL 24 HOUR AND start_time < TIMESTAMP '2026-01-01'
  AND end_time IS NOT NULL AND std2 IS NOT NULL AND spec IS NOT NULL
