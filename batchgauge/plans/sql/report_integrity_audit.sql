-- uses: stored_rows
WITH tests AS (
    SELECT pk, line_id,
           behind_start_datetime IS NULL OR behind_end_datetime IS NULL AS missing_time,
           behind_end_datetime < behind_start_datetime AS backwards,
           EXISTS (FROM batch_reports o WHERE o.line_id = r.line_id AND o.pk > r.pk
                   AND o.behind_start_datetime = r.behind_start_datetime) AS repeated_start,
           EXISTS (FROM batch_reports o WHERE o.line_id = r.line_id
                   AND o.behind_start_datetime < r.behind_start_datetime
                   AND o.behind_end_datetime > r.behind_start_datetime) AS overlap,
           list_bool_or([metric_counts[i + 3] <> metric_counts[i]::BIGINT + metric_counts[i + 1] + metric_counts[i + 2]
                         FOR i IN range(1, 33, 4)]) AS counts_disagree,
           front_start_datetime > behind_end_datetime
               OR front_start_datetime < behind_end_datetime - INTERVAL 3 HOUR AS bad_pairing,
           front_norm_name <> behind_norm_name AS spec_mismatch
    FROM stored_rows r
)
SELECT pk, rule_name, line_id
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE (pk, line_id)) INTO NAME rule_name VALUE broken)
WHERE broken
