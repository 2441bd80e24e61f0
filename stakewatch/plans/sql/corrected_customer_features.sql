-- The features with one flag per day, and with missing sports figures counted as 0.
WITH single AS {events_with_single_flags}, missing_sports AS (SELECT 0 AS value)
SELECT * FROM (WITH clickstream AS (FROM single) FROM {features_by_registration})
