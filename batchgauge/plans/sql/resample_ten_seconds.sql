-- uses: station_rows, front_standards_attach, behind_standards_attach
SELECT f.line_id, time_bucket(INTERVAL 10 SECOND, f.dt) AS dt,
       CASE WHEN f.running THEN f.batch END AS front_batch,
       CASE WHEN b.running THEN b.batch END AS behind_batch,
       f.spec AS front_norm_name, b.spec AS behind_norm_name,
       f.front_zl_op, f.front_zl_mc, f.front_zk_op, f.front_zk_mc, f.behind_zk_op, f.behind_zk_mc,
       f.top_extruder_velocity, f.line_velocity_real, f.line_velocity_set,
       coalesce(bool_or(f.control) OVER bucket, false) AS control,
       coalesce(bool_or(f.status) OVER bucket, false) AS status,
       fs.front_zl_standard, fs.front_zk_standard, bs.behind_zk_standard
FROM station_rows f
JOIN station_rows b ON b.line_id = f.line_id AND b.dt = f.dt
JOIN front_standards_attach fs ON fs.line_id = f.line_id AND fs.dt = f.dt
JOIN behind_standards_attach bs ON bs.line_id = b.line_id AND bs.behind_batch = b.batch
WHERE f.station = 'front' AND b.station = 'behind'
WINDOW bucket AS (PARTITION BY f.line_id, time_bucket(INTERVAL 10 SECOND, f.dt))
QUALIFY f.dt = min(f.dt) OVER bucket
