-- uses: current_batches
SELECT pk, line_id, behind_norm_name AS spec, behind_start_datetime, behind_zk_cpk_avg::DOUBLE AS cpk,
       lag(cpk) OVER w AS previous_cpk, cpk - previous_cpk AS cpk_change,
       avg(cpk) OVER (w ROWS 4 PRECEDING) AS moving_cpk,
       avg(cpk) OVER (w RANGE INTERVAL 604799 SECOND PRECEDING) AS week_cpk
FROM current_batches
WHERE behind_norm_name IS NOT NULL AND behind_zk_cpk_avg IS NOT NULL
WINDOW w AS (PARTITION BY line_id, behind_norm_name ORDER BY behind_start_datetime)
