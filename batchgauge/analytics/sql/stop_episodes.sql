-- uses: station_rows
WITH flagged AS (
    SELECT *, (running = lag(running) OVER w AND dt <= lag(dt) OVER w + INTERVAL 60 SECOND) IS NOT TRUE AS is_new,
           CASE WHEN lead(dt) OVER w <= dt + INTERVAL 60 SECOND THEN lead(dt) OVER w END AS next_dt
    FROM station_rows
    WINDOW w AS (PARTITION BY line_id, station ORDER BY dt)
),
numbered AS (SELECT *, sum(is_new::INT) OVER (PARTITION BY line_id, station ORDER BY dt) AS episode FROM flagged)
SELECT line_id, station, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS row_count,
       last(next_dt ORDER BY dt) AS resumed_at, date_diff('second', first_dt, resumed_at) AS stop_seconds,
       first(CASE WHEN NOT status THEN 'machine_off' WHEN speed <= 5 THEN 'slow' ELSE 'unknown' END ORDER BY dt)
           AS cause,
       first(raw_spec ORDER BY dt) AS spec
FROM numbered
WHERE NOT running
GROUP BY line_id, station, episode
