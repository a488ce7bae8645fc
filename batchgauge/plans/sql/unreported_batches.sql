-- uses: batch_runs, running_buckets, batch_alignment
WITH lengths AS (SELECT DISTINCT line_id, station, batch, batch_length FROM running_buckets)
SELECT line_id, station, batch, spec, first_dt, last_dt, coalesce(batch_length, 0) AS running_buckets,
       CASE WHEN batch_length > 60 THEN 'unpaired' WHEN batch_length > 0 THEN 'too_short' ELSE 'never_ran' END AS reason
FROM batch_runs r
LEFT JOIN lengths USING (line_id, station, batch)
WHERE coalesce(batch_length, 0) <= 60
   OR station = 'front' AND NOT EXISTS (FROM batch_alignment a WHERE a.line_id = r.line_id AND a.front_batch = r.batch)
