-- `settled_readings` laid on the seconds of `grid` and carried forward.
WITH laid AS (SELECT * FROM grid LEFT JOIN {{pivoted_signals}} USING (line_id, dt))
SELECT line_id, dt, last_value(COLUMNS(* EXCLUDE (line_id, dt)) IGNORE NULLS) OVER (PARTITION BY line_id ORDER BY dt)
FROM laid
