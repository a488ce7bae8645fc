-- One row per line and second of `settled_readings`, with a column per signal.
SELECT line_id, dt,
       any_value(text_value) FILTER (column_name = 'front_norm_name') AS front_norm_name,
       any_value(text_value) FILTER (column_name = 'behind_norm_name') AS behind_norm_name,
       any_value(number_value) FILTER (column_name = 'front_zl_op') AS front_zl_op,
       any_value(number_value) FILTER (column_name = 'front_zl_mc') AS front_zl_mc,
       any_value(number_value) FILTER (column_name = 'front_zk_op') AS front_zk_op,
       any_value(number_value) FILTER (column_name = 'front_zk_mc') AS front_zk_mc,
       any_value(number_value) FILTER (column_name = 'behind_zk_op') AS behind_zk_op,
       any_value(number_value) FILTER (column_name = 'behind_zk_mc') AS behind_zk_mc,
       any_value(number_value) FILTER (column_name = 'top_extruder_velocity') AS top_extruder_velocity,
       any_value(number_value) FILTER (column_name = 'line_velocity_real') AS line_velocity_real,
       any_value(number_value) FILTER (column_name = 'line_velocity_set') AS line_velocity_set,
       any_value(flag_value) FILTER (column_name = 'control') AS control,
       any_value(flag_value) FILTER (column_name = 'status') AS status
FROM settled_readings
GROUP BY ALL
