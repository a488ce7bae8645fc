WITH RECURSIVE spans AS (
    SELECT line_id, behind_start_datetime AS s, behind_end_datetime AS e, max(pk) AS pk
    FROM batch_reports
    WHERE s <= e
    GROUP BY ALL
),
links AS (
    SELECT a.pk, b.pk AS other FROM spans a JOIN spans b ON a.line_id = b.line_id AND a.s <= b.e AND b.s <= a.e
),
connected AS (
    SELECT * FROM links
    UNION
    SELECT c.pk, l.other FROM connected c JOIN links l ON l.pk = c.other
),
kept AS (
    SELECT a.line_id, a.s AS behind_start_datetime, a.e AS behind_end_datetime,
           first(b.pk ORDER BY b.e - b.s DESC, b.pk DESC) AS kept_pk
    FROM connected c JOIN spans a ON a.pk = c.pk JOIN spans b ON b.pk = c.other
    GROUP BY ALL
)
SELECT pk, line_id,
       CASE WHEN kept_pk IS NULL THEN 'unusable' WHEN kept_pk = pk THEN 'keep' ELSE 'remove' END AS decision, kept_pk
FROM batch_reports
LEFT JOIN kept USING (line_id, behind_start_datetime, behind_end_datetime)
