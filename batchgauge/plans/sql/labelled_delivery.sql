-- uses: checkpoints
-- What a merge into `batch_reports` does with each row of `delivery`.
SELECT d.*, checkpoint_pk,
       CASE WHEN checkpoint_pk IS NULL THEN 'insert'
            WHEN behind_start_datetime < checkpoint_start THEN 'drop'
            WHEN lag(behind_start_datetime) OVER (PARTITION BY line_id ORDER BY behind_start_datetime)
                >= checkpoint_start
                THEN 'insert'
            WHEN behind_start_datetime = checkpoint_start AND behind_end_datetime > checkpoint_end THEN 'update'
            WHEN behind_start_datetime = checkpoint_start OR behind_start_datetime < checkpoint_end THEN 'skip'
            ELSE 'insert'
       END AS action
FROM delivery d
LEFT JOIN checkpoints USING (line_id)
