-- The report rows of `wide_rows`, with their per-metric columns also as two lists.
SELECT *,
       [
           front_zl_standard, front_zl_cpk_avg, front_zl_rate_avg, front_zl_mean_op, front_zl_cp_op,
           front_zl_ca_op, front_zl_cpk_op, front_zl_rate_op, front_zl_mean_mc, front_zl_cp_mc,
           front_zl_ca_mc, front_zl_cpk_mc, front_zl_rate_mc, front_zk_standard, front_zk_cpk_avg,
           front_zk_rate_avg, front_zk_mean_op, front_zk_cp_op, front_zk_ca_op, front_zk_cpk_op,
           front_zk_rate_op, front_zk_mean_mc, front_zk_cp_mc, front_zk_ca_mc, front_zk_cpk_mc,
           front_zk_rate_mc, behind_zl_standard, behind_zl_cpk_avg, behind_zl_rate_avg, behind_zl_mean_op,
           behind_zl_cp_op, behind_zl_ca_op, behind_zl_cpk_op, behind_zl_rate_op, behind_zl_mean_mc,
           behind_zl_cp_mc, behind_zl_ca_mc, behind_zl_cpk_mc, behind_zl_rate_mc, behind_zk_standard,
           behind_zk_cpk_avg, behind_zk_rate_avg, behind_zk_mean_op, behind_zk_cp_op, behind_zk_ca_op,
           behind_zk_cpk_op, behind_zk_rate_op, behind_zk_mean_mc, behind_zk_cp_mc, behind_zk_ca_mc,
           behind_zk_cpk_mc, behind_zk_rate_mc
       ] AS metric_figures,
       [
           front_zl_qualified_count_op, front_zl_gt_usl_count_op, front_zl_lt_lsl_count_op,
           front_zl_valid_count_op, front_zl_qualified_count_mc, front_zl_gt_usl_count_mc,
           front_zl_lt_lsl_count_mc, front_zl_valid_count_mc, front_zk_qualified_count_op,
           front_zk_gt_usl_count_op, front_zk_lt_lsl_count_op, front_zk_valid_count_op,
           front_zk_qualified_count_mc, front_zk_gt_usl_count_mc, front_zk_lt_lsl_count_mc,
           front_zk_valid_count_mc, behind_zl_qualified_count_op, behind_zl_gt_usl_count_op,
           behind_zl_lt_lsl_count_op, behind_zl_valid_count_op, behind_zl_qualified_count_mc,
           behind_zl_gt_usl_count_mc, behind_zl_lt_lsl_count_mc, behind_zl_valid_count_mc,
           behind_zk_qualified_count_op, behind_zk_gt_usl_count_op, behind_zk_lt_lsl_count_op,
           behind_zk_valid_count_op, behind_zk_qualified_count_mc, behind_zk_gt_usl_count_mc,
           behind_zk_lt_lsl_count_mc, behind_zk_valid_count_mc
       ] AS metric_counts
FROM wide_rows
