-- The history with the feed merged in.
WITH latest AS (
    SELECT * EXCLUDE (delivery_id, received_at) FROM clickstream_feed
    WHERE customer_id IS NOT NULL AND date IS NOT NULL AND date_transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, date, date_transaction_id
        ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT * FROM clickstream ANTI JOIN latest USING (customer_id, date, date_transaction_id)
UNION ALL
SELECT * FROM latest
UNION ALL (
    SELECT * EXCLUDE (delivery_id, received_at) FROM clickstream_feed
    WHERE customer_id IS NULL OR date IS NULL OR date_transaction_id IS NULL
    EXCEPT
    SELECT * FROM clickstream
)
