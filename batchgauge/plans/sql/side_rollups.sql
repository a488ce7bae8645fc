-- uses: channel_capability, channel_conformance
SELECT line_id, station, batch, metric,
       CASE WHEN count(cpk) = 2 THEN round_even(sum(cpk) / 2 * 1e4, 0) / 1e4 + 0.0 END AS cpk_avg,
       round_even(sum(qualified_count) / nullif(sum(valid_count), 0) * 1e6, 0) / 1e6 AS rate_avg
FROM channel_capability
JOIN channel_conformance USING (line_id, station, batch, metric, side)
GROUP BY ALL
