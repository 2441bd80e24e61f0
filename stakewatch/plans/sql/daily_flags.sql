-- Flags per customer and date text.
SELECT customer_id, date, 1 AS is_high_risk, count(*) AS flags
FROM clickstream WHERE event_type = 'flagged_high_risk' GROUP BY customer_id, date
