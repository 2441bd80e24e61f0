-- Each request with its customer's model features.
SELECT r.*, f.* EXCLUDE (customer_id, is_high_risk)
FROM score_requests r LEFT JOIN {labelled_features} f ON r.customer_id = f.customer_id
