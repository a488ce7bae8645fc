WITH settled_readings AS {{typed_tag_readings}},
hours AS (
    SELECT DISTINCT line_id, date_trunc('hour', dt) AS hour_start, min(dt) OVER w AS earliest, max(dt) OVER w AS newest
    FROM settled_readings
    WINDOW w AS (PARTITION BY line_id)
),
grid AS (
    SELECT line_id, unnest(generate_series(
               greatest(hour_start, earliest), least(hour_start + INTERVAL 3599 SECOND, newest),
               INTERVAL 1 SECOND)) AS dt
    FROM hours
)
SELECT * FROM {{filled_grid}}
