-- uses: payload_decode
SELECT tag, dt, payload_id, line_id, column_name, text_value, number_value, flag_value
FROM payload_decode
WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY tag, dt ORDER BY payload_id DESC) = 1
