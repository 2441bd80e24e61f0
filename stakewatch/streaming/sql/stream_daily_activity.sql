-- Gold over the feed alone, once per customer-day.
WITH clickstream AS (FROM clickstream_feed WHERE customer_id IS NOT NULL AND date IS NOT NULL)
SELECT DISTINCT * FROM {gold_daily_activity}
