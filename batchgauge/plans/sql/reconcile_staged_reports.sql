WITH delivery AS (
    SELECT line_id, behind_start_datetime, behind_end_datetime, run_id
    FROM staged_reports
    QUALIFY row_number() OVER (PARTITION BY line_id, behind_start_datetime ORDER BY run_id DESC) = 1
)
SELECT * FROM {{labelled_delivery}}
