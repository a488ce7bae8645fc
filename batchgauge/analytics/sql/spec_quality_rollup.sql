-- uses: final_widths
SELECT ['spec_line', 'spec', 'line', 'plant'][grouping(spec, line_id) + 1] AS level, spec, line_id,
       count(*) AS batch_count, count(*) FILTER (cpk >= 1.33) AS capable_count,
       sum(valid)::BIGINT AS valid_count, sum(qualified)::BIGINT AS qualified_count,
       qualified_count / nullif(valid_count, 0) AS pass_rate, min(cpk) AS min_cpk, median(cpk) AS median_cpk
FROM final_widths
GROUP BY CUBE (spec, line_id)
HAVING count(*) > 0
