-- uses: current_batches
WITH modes AS (
    SELECT line_id, metric, if(metric = 'zl', front_zl_cpk_avg, front_zk_cpk_avg)::DOUBLE AS cpk,
           CASE WHEN control_rate >= 0.5 THEN cpk END AS a, CASE WHEN control_rate < 0.5 THEN cpk END AS m
    FROM current_batches, unnest(['zl', 'zk']) metrics(metric)
    WHERE control_rate IS NOT NULL AND cpk IS NOT NULL
)
SELECT line_id, metric, count(a) AS auto_count, count(m) AS manual_count, avg(a) AS auto_cpk, avg(m) AS manual_cpk,
       avg(a) - avg(m) AS cpk_gain,
       CASE WHEN min(a) < max(a) OR min(m) < max(m)
            THEN cpk_gain / sqrt(var_samp(a) / count(a) + var_samp(m) / count(m)) END AS t_value
FROM modes
GROUP BY line_id, metric
