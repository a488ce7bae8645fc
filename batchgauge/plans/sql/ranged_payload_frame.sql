-- uses: payload_validation, payload_decode
-- The frame of the seconds and entries within each line's row of `line_ranges`.
WITH covered AS (
    SELECT line_id, unnest(generate_series(slice_start, slice_end, INTERVAL 1 SECOND)) AS dt
    FROM payload_validation
    JOIN line_catalog USING (line_code)
    WHERE verdict = 'ok'
),
grid AS (
    SELECT DISTINCT line_id, dt FROM covered JOIN line_ranges USING (line_id) WHERE dt >= range_start AND dt < range_end
),
settled_readings AS (
    SELECT * FROM payload_decode
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY tag, dt ORDER BY payload_id DESC) = 1
)
SELECT * FROM {{filled_grid}}
