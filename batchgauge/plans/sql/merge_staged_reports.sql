-- uses: conform_staged_reports, stored_rows
WITH delivery AS (
    SELECT * EXCLUDE (run_id)
    FROM conform_staged_reports
    QUALIFY row_number() OVER (PARTITION BY line_id, behind_start_datetime ORDER BY run_id DESC) = 1
)
SELECT * FROM {{merged_delivery}}
