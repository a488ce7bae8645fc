-- uses: conform_staged_reports
WITH versions AS (
    SELECT max(run_id) AS last_run_id, count(*) AS version_count, line_id,
           arg_max(COLUMNS('^(control|front)_'), run_id), behind_start_datetime,
           arg_max(COLUMNS('^behind_(end_datetime|norm_name|count)'), run_id),
           list(metric_figures ORDER BY run_id DESC) AS figures, list(metric_counts ORDER BY run_id DESC) AS counts
    FROM conform_staged_reports
    GROUP BY line_id, behind_start_datetime
)
SELECT * EXCLUDE (figures, counts),
       [[version[i] FOR version IN figures IF version[i] IS NOT NULL][1] FOR i IN range(1, 53)] AS metric_figures,
       [[version[i] FOR version IN counts IF version[i] IS NOT NULL][1] FOR i IN range(1, 33)] AS metric_counts
FROM versions
