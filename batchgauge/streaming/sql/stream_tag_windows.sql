-- uses: typed_deliveries
WITH counted AS (
    SELECT * FROM typed_deliveries
    WHERE number_value IS NOT NULL AND received_at <= dt + INTERVAL 600 SECOND
    QUALIFY row_number() OVER (PARTITION BY tag, dt ORDER BY reading_id DESC) = 1
)
SELECT tag, time_bucket(INTERVAL 5 MINUTE, dt) AS window_start, count(*) AS reading_count,
       avg(number_value) AS mean_value, min(number_value) AS min_value, max(number_value) AS max_value,
       arg_max(number_value, dt) AS closing_value
FROM counted
GROUP BY ALL
