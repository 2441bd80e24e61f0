-- Gold, rebuilt in full over the merged events.
WITH merged AS {bronze_upsert}
SELECT * FROM (WITH clickstream AS (FROM merged) FROM {gold_daily_activity})
