-- uses: trimmed_samples, batch_limits
-- One row per trimmed sample and channel, with its batch's limits.
SELECT l.*, side, t.spec, t.dt, t.sample_no,
       CASE metric || '_' || side
           WHEN 'zl_op' THEN zl_op WHEN 'zl_mc' THEN zl_mc WHEN 'zk_op' THEN zk_op ELSE zk_mc
       END AS reading,
       CASE WHEN reading BETWEEN lsl_valid AND usl_valid THEN reading END AS valid_reading
FROM trimmed_samples t
JOIN batch_limits l USING (line_id, station, batch), unnest(['op', 'mc']) sides(side)
