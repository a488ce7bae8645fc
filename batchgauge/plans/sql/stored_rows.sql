-- The stored report in packed form.
WITH wide_rows AS (SELECT * FROM batch_reports)
SELECT * FROM {{packed_rows}}
