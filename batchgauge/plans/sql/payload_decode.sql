-- uses: payload_validation
WITH members AS (
    SELECT payload_id, v.line_code, v.slice_start, v.slice_end,
           unnest(map_entries(json_extract(payload, '$.Result')::MAP(VARCHAR, JSON))) AS member
    FROM payload_validation v
    JOIN tag_payloads USING (payload_id)
    WHERE verdict = 'ok'
),
entries AS (
    SELECT * EXCLUDE (member), member.key AS tag, unnest(map_entries(member.value::MAP(VARCHAR, JSON))) AS entry
    FROM members
),
untyped_values AS (
    SELECT payload_id, tag, entry.key AS time_text, line_id, column_name,
           CASE WHEN strftime(try_strptime(time_text, '%Y/%m/%d %H:%M:%S'), '%Y/%m/%d %H:%M:%S') = time_text
                THEN try_strptime(time_text, '%Y/%m/%d %H:%M:%S') END AS dt,
           CASE WHEN column_name IS NULL THEN 'unknown_tag'
                WHEN dt IS NULL THEN 'bad_time'
                WHEN dt NOT BETWEEN slice_start AND slice_end THEN 'off_slice'
                ELSE 'ok'
           END AS verdict,
           CASE WHEN verdict = 'ok' THEN entry.value END AS value
    FROM entries
    JOIN line_catalog USING (line_code)
    LEFT JOIN tag_catalog USING (line_code, tag)
)
SELECT * FROM {{typed_values}}
