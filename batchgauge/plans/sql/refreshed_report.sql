-- uses: resume_standards_scan
-- The packed `stored_rows` after a refresh that computes from `scanned_frame`.
WITH records AS (
    SELECT station, id, line_id AS line_no, dt AS start_time, control_end_dt AS end_time,
           zl_standard AS std1, zk_standard AS std2, norm_name AS spec
    FROM resume_standards_scan
),
delivery AS (
    WITH sensor_samples AS (SELECT * FROM scanned_frame),
    front_standards AS (SELECT * EXCLUDE (station) FROM records WHERE station = 'front'),
    behind_standards AS (SELECT * EXCLUDE (station) FROM records WHERE station = 'behind')
    SELECT * FROM {{batch_quality_report}}
)
SELECT * FROM {{merged_delivery}}
