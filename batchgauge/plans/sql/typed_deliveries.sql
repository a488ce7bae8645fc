-- Every delivery of a catalogued tag, typed on its own.
WITH untyped_values AS (
    SELECT *, CASE WHEN json_valid(raw_value) THEN raw_value::JSON END AS value
    FROM tag_readings
    JOIN tag_catalog USING (tag)
)
SELECT * FROM {{typed_values}}
