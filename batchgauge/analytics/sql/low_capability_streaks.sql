-- uses: current_batches
WITH rated AS (
    SELECT *, count(*) FILTER (behind_zk_cpk_avg >= 1) OVER w AS streak, lead(pk) OVER w IS NULL AS is_last
    FROM current_batches
    WHERE behind_zk_cpk_avg IS NOT NULL
    WINDOW w AS (PARTITION BY line_id ORDER BY behind_start_datetime)
)
SELECT line_id, min(behind_start_datetime) AS first_start, max(behind_start_datetime) AS last_start,
       count(*) AS batch_count, count(DISTINCT behind_norm_name) AS spec_count,
       min(behind_zk_cpk_avg) AS min_cpk, bool_or(is_last) AS ongoing
FROM rated
WHERE behind_zk_cpk_avg < 1
GROUP BY line_id, streak
HAVING count(*) >= 3
