-- uses: channel_samples, channel_capability
WITH rules(rule_name, k, m, n) AS (
    VALUES ('one_beyond_3', 3, 1, 1), ('two_of_three_beyond_2', 2, 2, 3),
           ('four_of_five_beyond_1', 1, 4, 5), ('eight_on_one_side', 0, 8, 8)
),
zoned AS (
    SELECT *, CASE WHEN reading - mean > k * sigma + 1e-9 THEN 'high'
      WHEN mean - reading > k * sigma + 1e-9 THEN 'low' END
               AS direction
    FROM channel_samples
    JOIN channel_capability USING (line_id, station, batch, metric, side), rules
    WHERE valid_reading IS NOT NULL AND sigma > 0
)
SELECT line_id, station, batch, metric, side, dt, rule_name, direction, reading AS sample_value
FROM zoned
WINDOW w AS (PARTITION BY line_id, station, batch, metric, side, rule_name ORDER BY dt ROWS n - 1 PRECEDING)
QUALIFY CASE direction WHEN 'high' THEN count(*) FILTER (direction = 'high') OVER w
                       WHEN 'low' THEN count(*) FILTER (direction = 'low') OVER w END >= m
