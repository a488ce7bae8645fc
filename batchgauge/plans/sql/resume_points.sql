-- uses: checkpoints
SELECT line_id, line_code, checkpoint_pk, checkpoint_start, checkpoint_end, checkpoint_spec,
       coalesce(checkpoint_start, TIMESTAMP '2022-03-01') AS resume_at, resume_at - INTERVAL 8 HOUR AS resume_utc
FROM line_catalog
LEFT JOIN checkpoints USING (line_id)
WHERE line_code IN (SELECT line_code FROM tag_catalog)
