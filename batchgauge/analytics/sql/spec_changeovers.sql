-- uses: station_batches
WITH changes AS (
    SELECT line_id, lag(spec) OVER w AS from_spec, spec AS to_spec,
           date_diff('second', lag(end_datetime) OVER w, start_datetime) AS lost
    FROM station_batches
    WHERE station = 'behind'
    WINDOW w AS (PARTITION BY line_id ORDER BY start_datetime)
)
SELECT from_spec, to_spec, count(*) AS changeover_count, count(DISTINCT line_id) AS line_count,
       sum(lost)::BIGINT AS total_seconds, max(lost) AS max_seconds, median(lost) AS median_seconds
FROM changes
WHERE from_spec <> to_spec AND lost <= 10800
GROUP BY ALL
