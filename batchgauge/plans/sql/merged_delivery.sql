-- uses: labelled_delivery
-- The packed `stored_rows` after merging the packed `delivery`.
WITH inserts AS (
    SELECT * EXCLUDE (checkpoint_pk),
           (SELECT greatest(max(pk), 0) FROM stored_rows) + row_number() OVER (ORDER BY line_id, behind_start_datetime)
               AS pk
    FROM labelled_delivery
    WHERE action = 'insert'
)
SELECT coalesce(u.action, 'keep') AS action, s.pk AS stored_pk, s.pk, s.id, s.line_id,
       coalesce(u.control_rate, s.control_rate) AS control_rate,
       coalesce(u.front_start_datetime, s.front_start_datetime) AS front_start_datetime,
       coalesce(u.front_end_datetime, s.front_end_datetime) AS front_end_datetime,
       coalesce(u.front_norm_name, s.front_norm_name) AS front_norm_name,
       coalesce(u.front_count, s.front_count) AS front_count,
       s.behind_start_datetime,
       coalesce(u.behind_end_datetime, s.behind_end_datetime) AS behind_end_datetime,
       coalesce(u.behind_norm_name, s.behind_norm_name) AS behind_norm_name,
       coalesce(u.behind_count, s.behind_count) AS behind_count,
       s.shift_name, s.front_control_rate, s.extra_info,
       [coalesce(u.metric_figures[i], s.metric_figures[i]) FOR i IN range(1, 53)] AS metric_figures,
       [coalesce(u.metric_counts[i], s.metric_counts[i]) FOR i IN range(1, 33)] AS metric_counts
FROM stored_rows s
LEFT JOIN labelled_delivery u ON u.checkpoint_pk = s.pk AND u.action = 'update'
UNION ALL BY NAME
SELECT *, regexp_replace(md5(concat_ws('|', pk, line_id, behind_start_datetime)),
                         '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-a\4-\5') AS id
FROM inserts
