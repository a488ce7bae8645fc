-- uses: typed_tag_readings
WITH holds AS (
    SELECT *, least(lead(dt) OVER (PARTITION BY tag ORDER BY dt), dt + INTERVAL 600 SECOND) AS until
    FROM typed_tag_readings
    WHERE number_value IS NOT NULL
),
held AS (SELECT tag, line_id, column_name, number_value, unnest(range(dt, until, INTERVAL 1 SECOND)) AS tick FROM holds)
SELECT tag, date_trunc('hour', tick) AS hour_start, line_id, column_name, count(*) AS covered_seconds,
       avg(number_value) AS mean_value, min(number_value) AS min_value, max(number_value) AS max_value
FROM held
GROUP BY ALL
