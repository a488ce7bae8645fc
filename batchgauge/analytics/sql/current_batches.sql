SELECT *
FROM batch_reports
WHERE behind_start_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id, behind_start_datetime ORDER BY pk DESC) = 1
