-- Deposits per customer and date text.
SELECT customer_id, date, count(*) AS num_deposits,
       coalesce(sum(deposit_amount), 0)::DOUBLE AS total_deposit_amt
FROM clickstream WHERE event_type = 'deposit' GROUP BY ALL
