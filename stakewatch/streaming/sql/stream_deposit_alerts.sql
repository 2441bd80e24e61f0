-- Sliding 24-hour windows with three or more deposits.
SELECT customer_id,
       time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(6 * step) AS window_start,
       count(*) AS deposits, coalesce(sum(deposit_amount), 0)::DOUBLE AS deposited
FROM (SELECT *, unnest([0, 1, 2, 3]) AS step FROM clickstream_feed)
WHERE event_type = 'deposit' AND customer_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 3
