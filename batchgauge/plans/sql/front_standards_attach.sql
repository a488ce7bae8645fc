-- uses: station_rows
WITH front AS (SELECT * FROM station_rows WHERE station = 'front'),
anchored AS (
    SELECT r.line_id, r.batch, s.*
    FROM front r
    JOIN front_standards s ON s.line_no = r.line_id AND s.start_time = r.dt AND s.spec = r.spec
    WHERE s.end_time IS NOT NULL AND s.std1 IS NOT NULL AND s.std2 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.line_id, r.dt ORDER BY s.end_time DESC, s.id DESC) = 1
)
SELECT r.line_id, r.dt, r.batch AS front_batch, r.spec,
       CASE WHEN r.dt <= a.end_time THEN a.id END AS standard_id,
       CASE WHEN r.dt <= a.end_time THEN a.std1 END AS front_zl_standard,
       CASE WHEN r.dt <= a.end_time THEN a.std2 END AS front_zk_standard
FROM front r
ASOF LEFT JOIN anchored a ON a.line_id = r.line_id AND a.batch = r.batch AND r.dt >= a.start_time
