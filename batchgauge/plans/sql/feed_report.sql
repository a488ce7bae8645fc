-- The batch quality report of the feed.
WITH sensor_samples AS {{feed_dense_frame}}
SELECT * FROM {{batch_quality_report}}
