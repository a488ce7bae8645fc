-- uses: batch_alignment, station_batches, batch_limits, channel_capability, channel_conformance, side_rollups
WITH gauges AS (
    SELECT line_id, station, batch, metric,
           [standard, cpk_avg, rate_avg] || flatten(list([mean, cp, ca, cpk, rate] ORDER BY side DESC)) AS figures,
           flatten(list([qualified_count, gt_usl_count, lt_lsl_count, valid_count] ORDER BY side DESC)) AS counts
    FROM channel_capability
    JOIN channel_conformance USING (line_id, station, batch, metric, side)
    JOIN side_rollups USING (line_id, station, batch, metric)
    JOIN batch_limits USING (line_id, station, batch, metric)
    GROUP BY line_id, station, batch, metric, standard, cpk_avg, rate_avg
),
stations AS (
    SELECT line_id, station, batch,
           list_resize(coalesce(any_value(figures) FILTER (metric = 'zl'), []), 13)
               || any_value(figures) FILTER (metric = 'zk') AS figures,
           list_resize(coalesce(any_value(counts) FILTER (metric = 'zl'), []), 8)
               || any_value(counts) FILTER (metric = 'zk') AS counts
    FROM gauges
    GROUP BY ALL
)
SELECT a.line_id, s.control_rate::FLOAT AS control_rate, a.front_start_datetime, a.front_end_datetime,
       s.spec AS front_norm_name, s.sample_count::INT AS front_count,
       a.behind_start_datetime, a.behind_end_datetime, a.spec AS behind_norm_name, NULL::INT AS behind_count,
       (list_resize(coalesce(f.figures, []), 26) || b.figures)::FLOAT[] AS metric_figures,
       (list_resize(coalesce(f.counts, []), 16) || b.counts)::INT[] AS metric_counts
FROM batch_alignment a
JOIN stations b ON b.line_id = a.line_id AND b.station = 'behind' AND b.batch = a.behind_batch
LEFT JOIN stations f ON f.line_id = a.line_id AND f.station = 'front' AND f.batch = a.front_batch
LEFT JOIN station_batches s ON s.line_id = a.line_id AND s.station = 'front' AND s.batch = a.front_batch
