-- uses: typed_deliveries
SELECT tag, dt, reading_id, line_id, column_name, text_value, number_value, flag_value
FROM typed_deliveries
JOIN line_catalog USING (line_code)
QUALIFY row_number() OVER (PARTITION BY tag, dt ORDER BY reading_id DESC) = 1
