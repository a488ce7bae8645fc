-- uses: current_channels
WITH worst AS (
    SELECT *, concat_ws('_', station, metric, side) AS channel
    FROM current_channels
    WHERE cpk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pk ORDER BY cpk, channel) = 1
)
SELECT line_id, date_trunc('month', behind_start_datetime)::DATE AS month_start,
       row_number() OVER (PARTITION BY line_id, month_start ORDER BY cpk, pk)::INT AS place,
       pk, behind_start_datetime, behind_norm_name AS spec, channel AS worst_channel, cpk AS worst_cpk
FROM worst
QUALIFY place <= 5
