-- Types the JSON `value` of each row of `untyped_values` by its `column_name`.
SELECT * EXCLUDE (value),
       CASE WHEN contains(column_name, 'norm') AND json_type(value) = 'VARCHAR' THEN value ->> '$' END AS text_value,
       CASE WHEN regexp_matches(column_name, 'zl_|zk_|velocity') AND json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN value::DOUBLE END AS number_value,
       CASE WHEN column_name IN ('control', 'status') AND json_type(value) = 'BOOLEAN'
            THEN value::BOOLEAN END AS flag_value
FROM untyped_values
