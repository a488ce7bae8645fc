-- uses: station_rows
SELECT line_id, station, batch, spec, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS row_count
FROM station_rows
GROUP BY ALL
