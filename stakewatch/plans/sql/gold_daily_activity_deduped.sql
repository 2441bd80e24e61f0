-- Gold in which repeated flags do not repeat a day.
WITH single AS {events_with_single_flags}
SELECT * FROM (WITH clickstream AS (FROM single) FROM {gold_daily_activity})
