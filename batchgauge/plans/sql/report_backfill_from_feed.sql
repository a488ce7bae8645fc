-- uses: feed_report
WITH numbered AS (SELECT row_number() OVER (ORDER BY line_id, behind_start_datetime) AS pk, * FROM feed_report)
SELECT pk,
       regexp_replace(md5(concat_ws('|', pk, line_id, behind_start_datetime)),
                      '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-a\4-\5') AS id,
       * EXCLUDE (pk)
FROM numbered
