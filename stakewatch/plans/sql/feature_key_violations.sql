-- Null and repeated customer ids among the registrations.
SELECT customer_id,
       CASE WHEN customer_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS violation,
       count(*) AS row_count,
       count(DISTINCT [gender, age_band]) AS variants
FROM clickstream
WHERE event_type = 'register'
GROUP BY customer_id
HAVING customer_id IS NULL OR count(*) > 1
