WITH wide_rows AS (SELECT DISTINCT * FROM staged_reports UNION ALL BY NAME (SELECT * FROM batch_reports LIMIT 0))
SELECT run_id, line_id,
       CASE WHEN isfinite(try_cast(control_rate AS FLOAT)) THEN try_cast(control_rate AS FLOAT) END AS control_rate,
       front_start_datetime, front_end_datetime, front_norm_name, try_cast(front_count AS INT) AS front_count,
       behind_start_datetime, behind_end_datetime, behind_norm_name, behind_count,
       [CASE WHEN isfinite(try_cast(x AS FLOAT)) THEN try_cast(x AS FLOAT) END FOR x IN metric_figures]
           AS metric_figures,
       [try_cast(x AS INT) FOR x IN metric_counts] AS metric_counts
FROM {{packed_rows}}
