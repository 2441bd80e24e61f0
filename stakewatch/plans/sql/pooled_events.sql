-- The events of the history and the feed that have a customer and a readable date.
SELECT e.*, d.day
FROM (FROM clickstream UNION ALL BY NAME FROM clickstream_feed) e
JOIN {readable_dates} d ON e.date = d.date
WHERE customer_id IS NOT NULL
