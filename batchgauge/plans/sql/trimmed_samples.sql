-- uses: running_buckets
SELECT line_id, station, dt, batch, bucket_no - 30 AS sample_no, spec,
       zl_op, zl_mc, zk_op, zk_mc, zl_standard, zk_standard, control
FROM running_buckets
WHERE bucket_no >= 30 AND bucket_no < batch_length - 30
