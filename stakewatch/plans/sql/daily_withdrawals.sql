-- Withdrawals per customer and date text.
SELECT customer_id, date, count(*) AS num_withdrawals,
       coalesce(sum(withdrawal_amount), 0)::DOUBLE AS total_withdrawal_amt
FROM clickstream WHERE event_type = 'withdrawal' GROUP BY ALL
