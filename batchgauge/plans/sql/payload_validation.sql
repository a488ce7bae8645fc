WITH shapes AS (
    SELECT p.*, line_code IN (SELECT line_code FROM line_catalog) AS known_line,
           coalesce(json_valid(payload), false) AS is_json,
           CASE WHEN is_json THEN json_extract(payload, '$.Result') END AS result,
           CASE WHEN json_type(result) = 'OBJECT' THEN json_extract(result, '$.*') END AS members
    FROM tag_payloads p
),
checked AS (
    SELECT *, coalesce(list_sum([len(json_keys(member)) FOR member IN members]), 0)::BIGINT AS entries,
           CASE WHEN NOT known_line THEN 'unknown_line'
                WHEN slice_end < slice_start OR slice_end >= slice_start + INTERVAL 12 HOUR THEN 'bad_slice'
                WHEN NOT is_json THEN 'not_json'
                WHEN members IS NULL
                  OR len([1 FOR member IN members IF json_type(member) IS DISTINCT FROM 'OBJECT']) > 0
                    THEN 'bad_shape'
                WHEN entries = 0 THEN 'empty'
                ELSE 'ok'
           END AS verdict
    FROM shapes
)
SELECT payload_id, line_code, slice_start, slice_end, verdict,
       CASE WHEN verdict IN ('ok', 'empty') THEN len(members) END AS tag_count,
       CASE WHEN verdict IN ('ok', 'empty') THEN entries END AS entry_count
FROM checked
