-- uses: station_rows
WITH records AS (
    SELECT 'front' AS station, id, line_no, end_time, std2, spec, start_time AS anchor_dt, std1 IS NULL AS lacks_weight
    FROM front_standards
    UNION ALL
    SELECT 'behind', id, line_no, end_time, std2, spec,
           make_timestamp(floor((epoch(start_time) + epoch(end_time)) / 2)::BIGINT * 1000000), false
    FROM behind_standards
),
tested AS (
    SELECT r.*,
           CASE WHEN line_no IS NULL OR anchor_dt IS NULL OR end_time IS NULL OR std2 IS NULL OR r.spec IS NULL
             OR lacks_weight
                    THEN 'incomplete'
                WHEN r.station = 'behind' AND std2 <= 0 THEN 'not_positive'
                WHEN line_no NOT IN (SELECT line_id FROM sensor_samples) THEN 'line_not_archived'
                WHEN s.dt IS NULL THEN 'no_sample'
                WHEN s.spec IS DISTINCT FROM r.spec THEN 'spec_mismatch'
           END AS fault
    FROM records r
    LEFT JOIN station_rows s ON s.line_id = r.line_no AND s.station = r.station AND s.dt = r.anchor_dt
)
SELECT station, id, line_no, anchor_dt,
       coalesce(fault, if(row_number() OVER rivals = 1, 'anchored', 'outranked')) AS verdict
FROM tested
WINDOW rivals AS (PARTITION BY station, line_no, anchor_dt, fault ORDER BY end_time DESC, id DESC)
