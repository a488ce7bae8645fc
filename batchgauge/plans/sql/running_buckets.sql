-- uses: resample_ten_seconds
-- The buckets in which a station runs, with their position in the batch and the batch's length.
WITH stacked AS (
    SELECT line_id, 'front' AS station, dt, front_batch AS batch, front_norm_name AS spec,
           front_zl_op AS zl_op, front_zl_mc AS zl_mc, front_zk_op AS zk_op, front_zk_mc AS zk_mc,
           front_zl_standard AS zl_standard, front_zk_standard AS zk_standard, control
    FROM resample_ten_seconds
    UNION ALL
    SELECT line_id, 'behind', dt, behind_batch, behind_norm_name,
           NULL, NULL, behind_zk_op, behind_zk_mc, NULL, behind_zk_standard, control
    FROM resample_ten_seconds
)
SELECT *,
       row_number() OVER (PARTITION BY line_id, station, batch ORDER BY dt) - 1 AS bucket_no,
       count(*) OVER (PARTITION BY line_id, station, batch) AS batch_length
FROM stacked
WHERE batch IS NOT NULL
