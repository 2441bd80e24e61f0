-- The silver table and amount of each delivery.
SELECT delivery_id,
       CASE event_type WHEN 'bet' THEN 'silver_bets' WHEN 'deposit' THEN 'silver_deposits'
            WHEN 'withdrawal' THEN 'silver_withdrawals' WHEN 'register' THEN 'silver_registrations'
            WHEN 'flagged_high_risk' THEN 'silver_flagged_high_risk' END AS table_name,
       customer_id, date,
       CASE event_type WHEN 'bet' THEN wager_amount WHEN 'deposit' THEN deposit_amount
            WHEN 'withdrawal' THEN withdrawal_amount END AS amount
FROM clickstream_feed WHERE table_name IS NOT NULL
