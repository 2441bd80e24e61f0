-- Each request becomes a customer of its own, who has only the events from before its day.
WITH requests AS (SELECT DISTINCT request_id, customer_id, requested_at FROM score_requests),
as_customers AS (
    SELECT e.* EXCLUDE (day, month) REPLACE (r.request_id::VARCHAR AS customer_id)
    FROM requests r
    JOIN {attributed_events} e ON e.customer_id = r.customer_id AND e.day < r.requested_at::DATE
    UNION ALL BY NAME
    SELECT request_id::VARCHAR AS customer_id, 'register' AS event_type
    FROM requests r WHERE r.customer_id IS NOT NULL AND requested_at IS NOT NULL
)
SELECT r.*, f.* EXCLUDE (customer_id, is_high_risk)
FROM requests r
LEFT JOIN (WITH clickstream AS (FROM as_customers) FROM {labelled_features}) f
       ON f.customer_id = r.request_id::VARCHAR
