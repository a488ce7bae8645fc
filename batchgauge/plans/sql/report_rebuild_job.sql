-- uses: batch_quality_report, stored_rows
WITH placed AS (
    SELECT s.*, behind_start_datetime > last_dt AS is_later,
           coalesce(behind_start_datetime BETWEEN first_dt AND last_dt, false) AS in_span
    FROM stored_rows s
    LEFT JOIN (SELECT line_id, min(dt) AS first_dt, max(dt) AS last_dt FROM sensor_samples GROUP BY ALL) USING (line_id)
),
matches AS (
    SELECT line_id, behind_start_datetime, max(pk) AS stored_pk, arg_max(id, pk) AS id
    FROM placed
    WHERE in_span
    GROUP BY ALL
),
resumed AS (
    SELECT line_id, max(pk) AS checkpoint_pk, arg_max(is_later, pk) AS goes_on
    FROM placed
    WHERE NOT in_span AND behind_start_datetime IS NOT NULL AND behind_end_datetime IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY line_id, behind_start_datetime) AS batch_no,
           stored_pk IS NOT NULL AND coalesce(lag(stored_pk) OVER by_start < stored_pk, true) AS rises
    FROM batch_quality_report
    LEFT JOIN matches USING (line_id, behind_start_datetime)
    WINDOW by_start AS (PARTITION BY line_id ORDER BY behind_start_datetime)
),
keyed AS (
    SELECT n.* EXCLUDE (batch_no, rises),
           CASE
               WHEN bool_and(rises) OVER line
                    AND (checkpoint_pk IS NULL OR goes_on = (checkpoint_pk > max(stored_pk) OVER line)) THEN stored_pk
               WHEN goes_on THEN (SELECT least(min(pk), 1) FROM stored_rows) - count(*) OVER () - 1 + batch_no
               ELSE (SELECT greatest(max(pk), 0) FROM stored_rows) + batch_no
           END AS pk
    FROM numbered n
    LEFT JOIN resumed USING (line_id)
    WINDOW line AS (PARTITION BY line_id)
)
SELECT if(stored_pk IS NULL, 'insert', 'replace') AS action, stored_pk, pk,
       coalesce(id, regexp_replace(md5(concat_ws('|', pk, line_id, behind_start_datetime)),
                                   '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-a\4-\5')) AS id,
       * EXCLUDE (stored_pk, pk, id)
FROM keyed
UNION ALL BY NAME
SELECT 'delete' AS action, p.pk AS stored_pk, pk, id, line_id, control_rate,
       COLUMNS('^(front|behind)_(start_datetime|end_datetime|norm_name|count)$'), metric_figures, metric_counts
FROM placed p
ANTI JOIN keyed k ON k.stored_pk = p.pk
WHERE in_span
