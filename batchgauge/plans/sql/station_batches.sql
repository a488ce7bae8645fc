-- uses: trimmed_samples
SELECT line_id, station, batch, spec, min(dt) AS start_datetime, max(dt) AS end_datetime, count(*) AS bucket_count,
       CASE WHEN station = 'front' THEN count(zl_op) END AS sample_count,
       round_even(count(zl_op) FILTER (control) / nullif(count(zl_op), 0) * 1e6, 0) / 1e6 AS control_rate
FROM trimmed_samples
GROUP BY line_id, station, batch, spec
