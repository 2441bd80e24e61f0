-- Each withdrawal with the next deposit within a week.
WITH events AS MATERIALIZED (
    SELECT *, row_number() OVER () AS event
    FROM {attributed_events} WHERE date_transaction_id IS NOT NULL
)
SELECT w.customer_id, w.day, w.date_transaction_id, w.withdrawal_amount,
       d.day AS deposit_day, d.deposit_amount, (d.day - w.day)::INTEGER AS days_between
FROM (FROM events WHERE event_type = 'withdrawal') w
LEFT JOIN (FROM events WHERE event_type = 'deposit') d
       ON d.customer_id = w.customer_id AND d.day <= w.day + 7
      AND (d.day, d.date_transaction_id) > (w.day, w.date_transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY w.event
    ORDER BY d.day, d.date_transaction_id, d.deposit_amount DESC NULLS LAST) = 1
