SELECT line_id, pk AS checkpoint_pk, behind_start_datetime AS checkpoint_start, behind_end_datetime AS checkpoint_end,
       behind_norm_name AS checkpoint_spec
FROM batch_reports
WHERE behind_start_datetime IS NOT NULL AND behind_end_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY pk DESC) = 1
