-- uses: station_batches
SELECT b.line_id, b.batch AS behind_batch, b.spec,
       b.start_datetime AS behind_start_datetime, b.end_datetime AS behind_end_datetime,
       f.batch AS front_batch, f.start_datetime AS front_start_datetime, f.end_datetime AS front_end_datetime
FROM station_batches b
LEFT JOIN station_batches f
       ON f.station = 'front' AND f.line_id = b.line_id AND f.spec = b.spec
      AND f.start_datetime BETWEEN b.end_datetime - INTERVAL 3 HOUR AND b.end_datetime
WHERE b.station = 'behind'
QUALIFY row_number() OVER (PARTITION BY b.line_id, b.batch ORDER BY f.start_datetime DESC) = 1
