-- uses: stored_rows
-- One row per stored row and each of the eight channels, measured or not.
SELECT pk, ['front', 'behind'][g // 2 + 1] AS station, ['zl', 'zk'][g % 2 + 1] AS metric, ['op', 'mc'][d + 1] AS side,
       line_id,
       if(g < 2, front_norm_name, behind_norm_name) AS spec,
       if(g < 2, front_start_datetime, behind_start_datetime) AS start_datetime,
       if(g < 2, front_end_datetime, behind_end_datetime) AS end_datetime,
       metric_figures[13 * g + 1] AS standard,
       metric_figures[13 * g + 5 * d + 4] AS mean,
       metric_figures[13 * g + 5 * d + 5] AS cp,
       metric_figures[13 * g + 5 * d + 6] AS ca,
       metric_figures[13 * g + 5 * d + 7] AS cpk,
       metric_figures[13 * g + 5 * d + 8] AS rate,
       metric_counts[8 * g + 4 * d + 1] AS qualified_count,
       metric_counts[8 * g + 4 * d + 2] AS gt_usl_count,
       metric_counts[8 * g + 4 * d + 3] AS lt_lsl_count,
       metric_counts[8 * g + 4 * d + 4] AS valid_count
FROM stored_rows, range(4) gauges(g), range(2) sides(d)
