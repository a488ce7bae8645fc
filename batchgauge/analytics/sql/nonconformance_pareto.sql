-- uses: current_channels
WITH totals AS (
    SELECT line_id, behind_norm_name AS spec, station, metric, direction,
           sum(if(direction = 'high', gt_usl_count, lt_lsl_count))::BIGINT AS defect_count
    FROM current_channels, unnest(['high', 'low']) directions(direction)
    WHERE behind_norm_name IS NOT NULL
    GROUP BY ALL
    HAVING defect_count > 0
)
SELECT *, row_number() OVER ranked::INT AS place,
       defect_count / sum(defect_count) OVER line AS share,
       sum(defect_count) OVER ranked / sum(defect_count) OVER line AS cumulative_share,
       5 * (sum(defect_count) OVER ranked - defect_count) < 4 * sum(defect_count) OVER line AS vital
FROM totals
WINDOW line AS (PARTITION BY line_id),
       ranked AS (PARTITION BY line_id ORDER BY defect_count DESC, spec, station, metric, direction)
