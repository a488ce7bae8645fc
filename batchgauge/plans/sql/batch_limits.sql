-- uses: trimmed_samples
WITH by_metric AS (
    SELECT line_id, station, batch, 'zl' AS metric, zl_op AS op, zl_mc AS mc, zl_standard::DOUBLE AS target
    FROM trimmed_samples WHERE station = 'front'
    UNION ALL
    SELECT line_id, station, batch, 'zk', zk_op, zk_mc, zk_standard::DOUBLE FROM trimmed_samples
),
filled AS (
    SELECT *, coalesce(target, (avg(op) OVER w + avg(mc) OVER w) / 2) AS filled_target
    FROM by_metric
    WINDOW w AS (PARTITION BY line_id, station, batch, metric)
),
resolved AS (SELECT line_id, station, batch, metric, favg(filled_target) AS standard FROM filled GROUP BY ALL),
unrounded AS (
    SELECT *,
           CASE WHEN metric = 'zl'
                THEN [standard * 0.9700000286102295e0, standard * 1.0299999713897705e0,
                      standard * 0.949999988079071e0, standard * 1.0499999523162842e0]
                WHEN standard < 400 THEN [standard - 4, standard + 4, standard - 10, standard + 10]
                ELSE [standard - 10, standard + 10, standard - 15, standard + 15]
           END AS bounds
    FROM resolved
)
SELECT line_id, station, batch, metric, standard,
       round_even(bounds[1] * 1e6, 0) / 1e6 AS lsl, round_even(bounds[2] * 1e6, 0) / 1e6 AS usl,
       round_even(bounds[3] * 1e6, 0) / 1e6 AS lsl_valid, round_even(bounds[4] * 1e6, 0) / 1e6 AS usl_valid
FROM unrounded
