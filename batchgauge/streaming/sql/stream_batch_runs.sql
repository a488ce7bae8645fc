-- uses: batch_runs
SELECT line_id, station, first_dt, last_dt, spec, row_count,
       lead(first_dt) OVER (PARTITION BY line_id, station ORDER BY batch) AS closed_at
FROM batch_runs
