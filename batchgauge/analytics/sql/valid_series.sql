-- uses: channel_samples
-- Each channel's plausible samples as lists in time order.
SELECT line_id, station, batch, metric, side, standard, lsl, usl,
       list(dt ORDER BY dt) AS times, list(reading ORDER BY dt) AS readings
FROM channel_samples
WHERE valid_reading IS NOT NULL
GROUP BY ALL
