WITH on_time AS (SELECT * FROM tag_readings WHERE received_at <= dt + INTERVAL 60 SECOND),
early_report AS (WITH tag_readings AS (SELECT * FROM on_time) SELECT * FROM {{feed_report}}),
final_report AS {{feed_report}},
versions AS (
    SELECT is_final, line_id, behind_start_datetime, behind_end_datetime, metric_figures[41] AS cpk,
           (front_start_datetime, front_end_datetime, front_norm_name, front_count,
            behind_end_datetime, behind_norm_name, behind_count, metric_counts) AS facts
    FROM (SELECT false AS is_final, * FROM early_report UNION ALL SELECT true, * FROM final_report)
)
SELECT line_id, behind_start_datetime,
       CASE WHEN bool_and(is_final) THEN 'added' WHEN NOT bool_or(is_final) THEN 'removed'
            WHEN count(DISTINCT facts) = 1 THEN 'same' ELSE 'changed' END AS outcome,
       any_value(behind_end_datetime) FILTER (NOT is_final) AS early_end,
       any_value(behind_end_datetime) FILTER (is_final) AS final_end,
       any_value(cpk) FILTER (NOT is_final) AS early_cpk,
       any_value(cpk) FILTER (is_final) AS final_cpk
FROM versions
GROUP BY ALL
