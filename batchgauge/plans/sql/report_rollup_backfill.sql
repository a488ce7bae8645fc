WITH wide_rows AS (SELECT * FROM legacy_reports UNION ALL BY NAME (SELECT * FROM batch_reports LIMIT 0)),
rollups AS (
    SELECT pk, line_id,
           [round_even((round_even(metric_figures[13 * g + 7]::DOUBLE * 1e4, 0) / 1e4
                        + round_even(metric_figures[13 * g + 12]::DOUBLE * 1e4, 0) / 1e4) / 2 * 1e4, 0) / 1e4
            FOR g IN range(4)]::FLOAT[] AS cpk,
           [round_even((metric_counts[8 * g + 1]::BIGINT + metric_counts[8 * g + 5])
                       / nullif(metric_counts[8 * g + 4]::BIGINT + metric_counts[8 * g + 8], 0) * 1e6, 0) / 1e6
            FOR g IN range(4)]::FLOAT[] AS rate
    FROM {{packed_rows}}
)
SELECT pk, line_id,
       cpk[1] AS front_zl_cpk_avg, cpk[2] AS front_zk_cpk_avg,
       rate[1] AS front_zl_rate_avg, rate[2] AS front_zk_rate_avg,
       cpk[3] AS behind_zl_cpk_avg, cpk[4] AS behind_zk_cpk_avg,
       rate[3] AS behind_zl_rate_avg, rate[4] AS behind_zk_rate_avg
FROM rollups
