-- Ledger entries that do not open with the previous closing balance.
SELECT *, (initial_balance::DECIMAL(38,2) - previous_balance)::DOUBLE AS difference
FROM (
    SELECT *, lag(ending_balance) OVER (
               PARTITION BY customer_id
               ORDER BY day, date_transaction_id, initial_balance, ending_balance
           ) AS previous_balance
    FROM (
        SELECT DISTINCT customer_id, day, date_transaction_id, initial_balance, ending_balance
        FROM {attributed_events}
        WHERE event_type IN ('bet', 'deposit', 'withdrawal') AND date_transaction_id IS NOT NULL
          AND initial_balance IS NOT NULL AND ending_balance IS NOT NULL
    )
)
WHERE initial_balance != previous_balance
