-- uses: channel_samples
WITH paired AS (
    SELECT *, CASE WHEN sample_no % 2 = 0 THEN valid_reading + lead(valid_reading) OVER w END AS pair_sum
    FROM channel_samples
    WINDOW w AS (PARTITION BY line_id, station, batch, metric, side ORDER BY sample_no)
)
SELECT line_id, station, batch, metric, side,
       count(*) FILTER (reading BETWEEN lsl AND usl) AS qualified_count,
       count(*) FILTER (valid_reading > usl) AS gt_usl_count,
       count(*) FILTER (valid_reading < lsl) AS lt_lsl_count,
       count(valid_reading) AS valid_count,
       round_even(count(*) FILTER (pair_sum BETWEEN 2 * lsl AND 2 * usl) / nullif(count(pair_sum), 0) * 1e6, 0) / 1e6
           AS rate
FROM paired
GROUP BY ALL
