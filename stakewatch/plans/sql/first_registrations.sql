-- The demographics of each customer's first registration.
SELECT customer_id, gender, age_band
FROM clickstream
WHERE event_type = 'register' AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY date NULLS LAST, gender NULLS LAST, age_band NULLS LAST) = 1
