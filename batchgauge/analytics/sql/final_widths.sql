-- uses: current_batches
SELECT behind_norm_name AS spec, line_id, behind_zk_cpk_avg::DOUBLE AS cpk,
       coalesce(behind_zk_valid_count_op::BIGINT, 0) + coalesce(behind_zk_valid_count_mc, 0) AS valid,
       coalesce(behind_zk_qualified_count_op::BIGINT, 0) + coalesce(behind_zk_qualified_count_mc, 0) AS qualified
FROM current_batches
WHERE behind_norm_name IS NOT NULL
