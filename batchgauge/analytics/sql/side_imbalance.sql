-- uses: current_channels
WITH differences AS (
    SELECT op.line_id, station, metric, (op.mean::DOUBLE - mc.mean::DOUBLE) / op.standard::DOUBLE AS d
    FROM current_channels op
    JOIN current_channels mc USING (pk, station, metric)
    WHERE op.side = 'op' AND mc.side = 'mc' AND op.standard > 0 AND d IS NOT NULL
)
SELECT line_id, station, metric, count(*) AS batch_count, count(*) FILTER (d > 0) AS op_higher_count,
       avg(d) AS mean_difference, stddev_samp(d) AS sd_difference, max(abs(d)) AS max_abs_difference
FROM differences
GROUP BY ALL
