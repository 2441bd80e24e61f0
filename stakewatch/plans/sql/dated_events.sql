-- The history with each event's day and month, null where its date is unreadable.
SELECT e.*, d.day, CAST(date_trunc('month', d.day) AS DATE) AS month
FROM clickstream e LEFT JOIN {readable_dates} d ON e.date = d.date
