-- The history with at most one flag per customer and date text.
SELECT * FROM clickstream
QUALIFY event_type IS DISTINCT FROM 'flagged_high_risk'
     OR row_number() OVER (PARTITION BY event_type, customer_id, date) = 1
