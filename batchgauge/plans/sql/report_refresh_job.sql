-- uses: stored_rows, resume_points
WITH line_ranges AS (
    SELECT line_id, resume_at - INTERVAL 12 HOUR AS range_start, TIMESTAMP '2026-01-01' AS range_end FROM resume_points
),
scanned_frame AS {{ranged_payload_frame}}
SELECT * EXCLUDE (shift_name, front_control_rate, extra_info) FROM {{refreshed_report}} WHERE action <> 'keep'
