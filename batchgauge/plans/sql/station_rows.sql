-- Distinct sensor rows, once per station, with that station's cleaned spec and batch number.
WITH distinct_rows AS (SELECT DISTINCT * FROM sensor_samples),
stacked AS (
    SELECT *, 'front' AS station, front_norm_name AS raw_spec, top_extruder_velocity AS speed FROM distinct_rows
    UNION ALL
    SELECT *, 'behind', behind_norm_name, line_velocity_real FROM distinct_rows
),
cleaned AS (
    SELECT *, CASE WHEN raw_spec <> '' AND NOT contains(raw_spec, chr(10)) THEN raw_spec END AS spec FROM stacked
),
flagged AS (
    SELECT *, row_number() OVER w = 1 OR spec IS DISTINCT FROM lag(spec) OVER w AS starts_batch
    FROM cleaned
    WINDOW w AS (PARTITION BY line_id, station ORDER BY dt)
)
SELECT * EXCLUDE (starts_batch),
       sum(starts_batch::INT) OVER (PARTITION BY line_id, station ORDER BY dt)::BIGINT AS batch,
       coalesce(status AND speed > 5, false) AS running
FROM flagged
