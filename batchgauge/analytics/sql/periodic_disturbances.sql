-- uses: channel_samples
WITH centred AS (
    SELECT line_id, station, batch, metric, side, spec, sample_no // 60 AS window_no, reading,
           reading - avg(reading) OVER own AS residual, date_diff('second', min(dt) OVER own, dt) AS elapsed
    FROM channel_samples
    WHERE valid_reading IS NOT NULL
    WINDOW own AS (PARTITION BY line_id, station, batch, metric, side, sample_no // 60)
),
windows AS (
    SELECT line_id, station, batch, metric, side, spec, window_no, period_seconds, count(*) AS n,
           min(reading) < max(reading) AS varies, sum(residual * residual) AS scatter,
           sum(residual * cos(2 * pi() * elapsed / period_seconds)) AS even,
           sum(residual * sin(2 * pi() * elapsed / period_seconds)) AS odd
    FROM centred, (SELECT 1200 / harmonic AS period_seconds FROM range(4, 41) harmonics(harmonic))
    GROUP BY ALL
),
strongest AS (
    SELECT line_id, station, batch, metric, side, spec, sum(n)::BIGINT AS sample_count, period_seconds,
           sum(2 * (even * even + odd * odd) / n) AS power, sum(scatter) AS scatter
    FROM windows
    GROUP BY line_id, station, batch, metric, side, spec, period_seconds
    HAVING sum(n) >= 60 AND bool_or(varies)
    QUALIFY power >= max(power) OVER (PARTITION BY line_id, station, batch, metric, side) * (1 - 1e-9)
)
SELECT * EXCLUDE (power, scatter), sqrt(2 * power / sample_count) AS amplitude, power / scatter AS strength,
       strength > 0.5 AS cyclic
FROM strongest
QUALIFY period_seconds = max(period_seconds) OVER (PARTITION BY line_id, station, batch, metric, side)
