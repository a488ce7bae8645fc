-- uses: resume_points
SELECT DISTINCT s.*
FROM sensor_samples s
JOIN resume_points USING (line_id)
WHERE dt >= resume_at - INTERVAL 12 HOUR AND dt < TIMESTAMP '2026-01-01'
