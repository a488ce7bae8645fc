WITH records AS (
    SELECT * FROM front_standards
    WHERE line_no IS NOT NULL AND start_time IS NOT NULL AND spec <> '' AND std1 > 0 AND std2 > 0
    QUALIFY row_number() OVER (PARTITION BY line_no, spec, start_time ORDER BY end_time DESC NULLS LAST, id DESC) = 1
),
flagged AS (
    SELECT *, [std1, std2] IS DISTINCT
    FROM lag([std1, std2]) OVER (PARTITION BY line_no, spec ORDER BY start_time) AS is_new
    FROM records
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY line_no, spec ORDER BY start_time)::INT AS version_no
    FROM flagged
)
SELECT line_no, spec, version_no, std1, std2, min(start_time) AS valid_from,
       lead(min(start_time)) OVER (PARTITION BY line_no, spec ORDER BY version_no) AS valid_to, count(*) AS record_count
FROM numbered
GROUP BY line_no, spec, version_no, std1, std2
