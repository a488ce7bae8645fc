-- uses: station_rows, batch_runs
WITH anchored AS (
    SELECT r.line_id, r.batch, r.dt, s.id, s.std2
    FROM station_rows r
    JOIN behind_standards s
      ON s.line_no = r.line_id AND s.spec = r.spec
        AND epoch(r.dt) = floor((epoch(s.start_time) + epoch(s.end_time)) / 2)
    WHERE r.station = 'behind' AND s.std2 > 0
    QUALIFY row_number() OVER (PARTITION BY r.line_id, r.batch ORDER BY r.dt, s.end_time DESC, s.id DESC) = 1
)
SELECT line_id, batch AS behind_batch, spec, id AS standard_id, dt AS anchor_dt, std2 AS behind_zk_standard
FROM batch_runs
LEFT JOIN anchored USING (line_id, batch)
WHERE station = 'behind'
