-- Runs of missing transaction numbers per customer-day.
SELECT customer_id, day, below + 1 AS first_missing, n - 1 AS last_missing, n - below - 1 AS missing
FROM (
    SELECT *, lag(n, 1, 0) OVER (PARTITION BY customer_id, day ORDER BY n) AS below
    FROM (
        SELECT DISTINCT customer_id, day, date_transaction_id AS n
        FROM {pooled_events}
        WHERE event_type IN ('bet', 'deposit', 'withdrawal') AND date_transaction_id >= 1
    )
)
WHERE n - below > 1
