WITH wide_rows AS (
    SELECT 'current' AS source, * FROM batch_reports UNION ALL BY NAME SELECT 'legacy' AS source, * FROM legacy_reports
)
SELECT source, pk, id, line_id, control_rate, front_start_datetime, front_end_datetime, front_norm_name, front_count,
       behind_start_datetime, behind_end_datetime, behind_norm_name, behind_count,
       shift_name, front_control_rate, extra_info, metric_figures, metric_counts
FROM {{packed_rows}}
