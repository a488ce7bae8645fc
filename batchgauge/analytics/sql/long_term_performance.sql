-- uses: current_channels
WITH batches AS (
    SELECT line_id, spec, side, valid_count AS n,
           ca::DOUBLE / if(standard < 400, 4, 10) AS m, 1 / (3 * cp::DOUBLE) AS s
    FROM current_channels
    WHERE station = 'behind' AND metric = 'zk' AND spec IS NOT NULL AND standard IS NOT NULL
      AND ca IS NOT NULL AND cp > 0 AND valid_count > 0
),
centred AS (
    SELECT *, sum(n * m) OVER w / sum(n) OVER w AS centre FROM batches WINDOW w AS (PARTITION BY line_id, spec, side)
),
pooled AS (
    SELECT line_id, spec, side, count(*) AS batch_count, sum(n)::BIGINT AS sample_count,
           any_value(centre) AS mean_offset,
           sum(n * s * s) / sum(n) AS within_variance,
           if(min(m) = max(m), 0, sum(n * (m - centre) ** 2) / sum(n)) AS between_variance
    FROM centred
    GROUP BY ALL
)
SELECT *, 1 / (3 * sqrt(within_variance + between_variance)) AS pp, (1 - abs(mean_offset)) * pp AS ppk FROM pooled
