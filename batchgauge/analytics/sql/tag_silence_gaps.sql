WITH heard AS (SELECT DISTINCT tag, dt, line_code, column_name FROM tag_readings JOIN tag_catalog USING (tag)),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY line_code ORDER BY dt) AS line_second FROM heard)
SELECT tag, lag(dt) OVER w AS silent_from, dt AS silent_until, line_code, column_name,
       date_diff('second', silent_from, dt) AS silent_seconds,
       line_second - lag(line_second) OVER w - 1 AS line_active_seconds
FROM ranked
WINDOW w AS (PARTITION BY tag ORDER BY dt)
QUALIFY silent_seconds > 600
