-- uses: typed_deliveries
WITH usable AS (
    SELECT * FROM typed_deliveries WHERE text_value IS NOT NULL OR number_value IS NOT NULL OR flag_value IS NOT NULL
),
newest AS (
    SELECT tag, count(*) OVER (PARTITION BY tag) AS usable_count, dt AS value_dt, text_value, number_value, flag_value
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY dt DESC, reading_id DESC) = 1
),
heard AS (
    SELECT tag, line_code, column_name, count(*) AS delivery_count, max(dt) AS last_heard
    FROM typed_deliveries
    GROUP BY ALL
)
SELECT tag, line_code, column_name, delivery_count, delivery_count - coalesce(usable_count, 0) AS unusable_count,
       last_heard, value_dt, text_value, number_value, flag_value
FROM heard
LEFT JOIN newest USING (tag)
