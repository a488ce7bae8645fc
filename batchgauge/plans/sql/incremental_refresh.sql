-- uses: stored_rows
WITH scanned_frame AS {{resume_sensor_scan}}
SELECT * EXCLUDE (shift_name, front_control_rate, extra_info) FROM {{refreshed_report}} WHERE action <> 'keep'
