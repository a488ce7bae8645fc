-- uses: payload_validation
WITH slices AS (
    SELECT *, verdict IN ('ok', 'empty') AS is_good
    FROM payload_validation
    WHERE verdict IN ('ok', 'empty', 'not_json', 'bad_shape')
),
covered AS (
    SELECT line_code, slice_start AS s, slice_end AS e FROM slices WHERE is_good
    UNION ALL
    SELECT line_code, min(slice_start) - INTERVAL 1 SECOND, min(slice_start) - INTERVAL 1 SECOND FROM slices GROUP BY 1
    UNION ALL
    SELECT line_code, max(slice_end) + INTERVAL 1 SECOND, max(slice_end) + INTERVAL 1 SECOND FROM slices GROUP BY 1
),
gaps AS (
    SELECT line_code,
           max(e) OVER (PARTITION BY line_code ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               + INTERVAL 1 SECOND AS gap_start,
           s - INTERVAL 1 SECOND AS gap_end
    FROM covered
    QUALIFY gap_start <= gap_end
)
SELECT *, date_diff('second', gap_start, gap_end) + 1 AS gap_seconds,
       (SELECT count(*) FROM slices f
        WHERE f.line_code = g.line_code AND NOT is_good AND slice_start <= gap_end
          AND slice_end >= gap_start) AS failed_count
FROM gaps g
