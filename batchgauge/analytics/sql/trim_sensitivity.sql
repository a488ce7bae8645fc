-- uses: running_buckets
-- Each trim gets batch numbers of its own, and positions shifted so that the usual trim of 30 has its effect.
WITH variants AS (
    SELECT * EXCLUDE (t) REPLACE (batch * 100 + t AS batch, bucket_no + 30 - t AS bucket_no,
                                  batch_length + 60 - 2 * t AS batch_length)
    FROM running_buckets, unnest([0, 12, 30, 60]) trims(t)
),
figures AS (WITH running_buckets AS (SELECT * FROM variants) SELECT * FROM {{channel_figures given running_buckets}})
SELECT line_id, station, metric, (batch % 100)::INT AS trim_buckets, count(DISTINCT batch) AS batch_count,
       sum(valid_count)::BIGINT AS valid_count, sum(qualified_count)::BIGINT AS qualified_count,
       sum(qualified_count) / nullif(sum(valid_count), 0) AS pass_rate, median(cpk) AS median_cpk
FROM figures
GROUP BY ALL
