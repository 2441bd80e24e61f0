-- Gold as full outer joins of each event type's daily rows, with money as decimals.
WITH deposits AS (
    SELECT customer_id, date, count(*) AS n, sum(deposit_amount) AS amount
    FROM clickstream WHERE event_type = 'deposit' GROUP BY ALL
), withdrawals AS (
    SELECT customer_id, date, count(*) AS n, sum(withdrawal_amount) AS amount
    FROM clickstream WHERE event_type = 'withdrawal' GROUP BY ALL
), flags AS (
    SELECT customer_id, date, 1 AS flag FROM clickstream WHERE event_type = 'flagged_high_risk'
)
SELECT customer_id, date,
       coalesce(num_bets, 0) AS num_bets,
       coalesce(total_wagered, 0) AS total_wagered,
       coalesce(min_wager, 0) AS min_wager,
       coalesce(max_wager, 0) AS max_wager,
       coalesce(mean_wager, 0) AS mean_wager,
       coalesce(winnings_losses, 0) AS winnings_losses,
       coalesce(deposits.n, 0) AS num_deposits,
       coalesce(deposits.amount, 0) AS total_deposit_amt,
       coalesce(withdrawals.n, 0) AS num_withdrawals,
       coalesce(withdrawals.amount, 0) AS total_withdrawal_amt,
       coalesce(flag, 0) AS is_high_risk
FROM {exact_daily_bets} bets
FULL JOIN deposits USING (customer_id, date)
FULL JOIN withdrawals USING (customer_id, date)
FULL JOIN flags USING (customer_id, date)
