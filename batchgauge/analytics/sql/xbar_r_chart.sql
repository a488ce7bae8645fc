-- uses: channel_samples
WITH subgroups AS (
    SELECT line_id, station, batch, metric, side, sample_no // 5 AS subgroup, min(dt) AS first_dt,
           avg(valid_reading) AS xbar, max(valid_reading) - min(valid_reading) AS sample_range
    FROM channel_samples
    GROUP BY ALL
    HAVING count(valid_reading) = 5
)
SELECT *, avg(xbar) OVER w AS centre,
       centre - 0.577 * avg(sample_range) OVER w AS xbar_lcl, centre + 0.577 * avg(sample_range) OVER w AS xbar_ucl,
       2.114 * avg(sample_range) OVER w AS range_ucl,
       xbar < xbar_lcl - 1e-9 OR xbar > xbar_ucl + 1e-9 AS xbar_alarm, sample_range > range_ucl + 1e-9 AS range_alarm
FROM subgroups
WINDOW w AS (PARTITION BY line_id, station, batch, metric, side)
