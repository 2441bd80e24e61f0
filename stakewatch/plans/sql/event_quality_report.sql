-- Rows with each fault, per event type.
WITH marked AS (
    SELECT *,
           CASE WHEN event_type IN ('bet', 'deposit', 'withdrawal', 'register', 'flagged_high_risk')
                THEN event_type ELSE 'other' END AS event_group,
           event_type IN ('bet', 'deposit', 'withdrawal') AS is_money,
           CASE event_type WHEN 'bet' THEN wager_amount WHEN 'deposit' THEN deposit_amount
                WHEN 'withdrawal' THEN withdrawal_amount END AS amount,
           CASE event_type WHEN 'bet' THEN win_loss_amount WHEN 'deposit' THEN deposit_amount
                WHEN 'withdrawal' THEN -withdrawal_amount END AS change,
           EXISTS (FROM clickstream r
                   WHERE r.customer_id = e.customer_id AND r.event_type = 'register') AS registered
    FROM {dated_events} e
)
SELECT event_group,
       count(*) AS row_count,
       count(*) - count(DISTINCT marked) AS repeated_rows,
       count(*) FILTER (customer_id IS NULL) AS no_customer,
       count(*) FILTER (customer_id IS NOT NULL AND NOT registered) AS unregistered,
       count(*) FILTER (day IS NULL) AS bad_date,
       count(*) FILTER (is_money AND date_transaction_id IS NULL) AS no_transaction_id,
       count(*) FILTER (is_money AND (amount IS NULL OR amount < 0)) AS bad_amount,
       count(*) FILTER (ending_balance::DECIMAL(38,2) - initial_balance != change)
           AS balance_mismatch
FROM marked GROUP BY event_group
