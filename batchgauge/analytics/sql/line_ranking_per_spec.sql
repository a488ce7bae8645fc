-- uses: final_widths
WITH totals AS (
    SELECT spec, line_id, count(*) AS batch_count, sum(valid)::BIGINT AS valid_count,
           sum(qualified)::BIGINT AS qualified_count, qualified_count / valid_count AS pass_rate
    FROM final_widths
    GROUP BY spec, line_id
    HAVING valid_count > 0
)
SELECT *, rank() OVER (PARTITION BY spec ORDER BY pass_rate DESC)::INT AS place,
       max(pass_rate) OVER (PARTITION BY spec) - pass_rate AS gap_to_best
FROM totals
