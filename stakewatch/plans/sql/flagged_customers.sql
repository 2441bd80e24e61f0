-- The customers who were ever flagged.
SELECT DISTINCT customer_id
FROM clickstream
WHERE event_type = 'flagged_high_risk' AND customer_id IS NOT NULL
