WITH records AS (
    SELECT 'front' AS station, id, line_no, start_time, end_time, spec, std1, std2 FROM front_standards
    UNION ALL
    SELECT 'behind', id, line_no, start_time, end_time, spec, NULL, std2 FROM behind_standards
)
SELECT station, a.id AS id_a, b.id AS id_b, line_no, greatest(a.start_time, b.start_time) AS overlap_start,
       date_diff('second', overlap_start, least(a.end_time, b.end_time)) AS overlap_seconds,
       a.spec IS NOT DISTINCT FROM b.spec AS same_spec,
       a.std1 IS NOT DISTINCT FROM b.std1 AND a.std2 IS NOT DISTINCT FROM b.std2 AS same_targets
FROM records a
JOIN records b USING (station, line_no)
WHERE a.id < b.id AND a.start_time < a.end_time AND b.start_time < b.end_time AND overlap_seconds > 0
