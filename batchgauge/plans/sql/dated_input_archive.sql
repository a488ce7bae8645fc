WITH landed AS (
    SELECT 'tag_payloads' AS source, line_code AS line, slice_start AS first_time, slice_end AS last_time,
           payload AS text
    FROM tag_payloads
    UNION ALL
    SELECT 'front_standards', line_no::VARCHAR, start_time, end_time, spec FROM front_standards
    UNION ALL
    SELECT 'behind_standards', line_no::VARCHAR, start_time, end_time, spec FROM behind_standards
)
SELECT source, line, first_time::DATE AS archive_date, count(*) AS row_count, min(first_time) AS first_start,
       max(first_time) AS last_start, max(last_time) AS last_end, sum(coalesce(strlen(text), 0))::BIGINT AS text_bytes
FROM landed
GROUP BY ALL
