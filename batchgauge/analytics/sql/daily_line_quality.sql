-- uses: current_batches, current_channels
WITH rates AS (
    SELECT line_id, (behind_start_datetime - INTERVAL 510 MINUTE)::DATE AS production_day,
           station || '_' || metric AS gauge,
           coalesce(sum(qualified_count), 0) / nullif(sum(valid_count), 0) AS rate
    FROM current_channels
    GROUP BY ALL
),
days AS (
    SELECT line_id, (behind_start_datetime - INTERVAL 510 MINUTE)::DATE AS production_day,
           count(*) AS batch_count, count(DISTINCT behind_norm_name) AS spec_count, avg(behind_zk_cpk_avg) AS mean_cpk,
           sum(control_rate::DOUBLE * front_count) FILTER (front_count > 0)
               / sum(front_count) FILTER (front_count > 0 AND control_rate IS NOT NULL) AS control_rate
    FROM current_batches
    GROUP BY ALL
)
SELECT line_id, production_day, batch_count, spec_count,
       any_value(rate) FILTER (gauge = 'front_zl') AS front_zl_pass_rate,
       any_value(rate) FILTER (gauge = 'front_zk') AS front_zk_pass_rate,
       any_value(rate) FILTER (gauge = 'behind_zk') AS behind_zk_pass_rate,
       mean_cpk, control_rate
FROM days
JOIN rates USING (line_id, production_day)
GROUP BY ALL
