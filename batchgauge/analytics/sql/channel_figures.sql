-- uses: channel_capability, channel_conformance
SELECT * FROM channel_capability JOIN channel_conformance USING (line_id, station, batch, metric, side)
