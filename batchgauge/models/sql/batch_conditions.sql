WITH sensor_samples AS (FROM trial_samples),
front_standards AS (FROM trial_front_standards),
behind_standards AS (FROM trial_behind_standards)
SELECT * FROM {{running_conditions}}
