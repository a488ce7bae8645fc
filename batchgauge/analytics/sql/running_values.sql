-- uses: station_rows
-- Each channel's values while its station runs a named spec.
SELECT line_id, raw_spec AS spec, channel, value
FROM station_rows
UNPIVOT (value FOR channel IN (front_zl_op, front_zl_mc, front_zk_op, front_zk_mc, behind_zk_op, behind_zk_mc))
WHERE running AND raw_spec <> '' AND starts_with(channel, station)
