WITH settled_readings AS {{typed_tag_readings}}
SELECT * FROM {{pivoted_signals}}
