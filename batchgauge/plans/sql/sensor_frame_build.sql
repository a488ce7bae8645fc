WITH line_ranges AS (
    SELECT line_id, '-infinity'::TIMESTAMP AS range_start, 'infinity'::TIMESTAMP AS range_end FROM line_catalog
)
SELECT * FROM {{ranged_payload_frame}}
