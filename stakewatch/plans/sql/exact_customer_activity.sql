-- Lifetime activity per customer, with money and ratios as decimals.
WITH totals AS (
    SELECT customer_id,
           count(*) AS gold_rows,
           count(date) AS active_betting_days,
           sum(num_bets)::BIGINT AS total_num_of_bets,
           sum(total_wagered) AS total_wagered_amt,
           sum(winnings_losses) AS total_win_loss_amount,
           count(*) FILTER (winnings_losses > 0) AS total_num_of_wins,
           sum(num_deposits)::BIGINT AS total_num_of_deposits,
           count(*) FILTER (num_deposits > 0) AS active_deposit_days,
           sum(total_deposit_amt) AS total_deposit_amt,
           sum(num_withdrawals)::BIGINT AS total_num_of_withdrawals,
           count(*) FILTER (num_withdrawals > 0) AS active_withdrawal_days,
           sum(total_withdrawal_amt) AS total_withdrawal_amt,
           min(date) AS registration_date,
           max(date) AS last_active_date,
           sum(is_high_risk)::BIGINT AS is_high_risk
    FROM {exact_daily_activity} GROUP BY customer_id
), days AS {readable_dates},
spans AS (
    SELECT totals.*, (latest.day - earliest.day)::INTEGER AS lifetime_days
    FROM totals
    LEFT JOIN days earliest ON earliest.date = registration_date
    LEFT JOIN days latest ON latest.date = last_active_date
)
SELECT customer_id, active_betting_days, total_num_of_bets,
       rounded_ratio(total_num_of_bets, gold_rows) AS avg_daily_bets,
       total_wagered_amt,
       rounded_ratio(total_wagered_amt, gold_rows) AS avg_daily_wager,
       total_win_loss_amount, total_num_of_wins, total_num_of_deposits, active_deposit_days,
       total_deposit_amt, total_num_of_withdrawals, active_withdrawal_days, total_withdrawal_amt,
       registration_date, last_active_date, is_high_risk,
       rounded_ratio(total_num_of_wins, total_num_of_bets) AS win_rate,
       rounded_ratio(active_deposit_days, active_betting_days) AS deposit_freq,
       rounded_ratio(active_withdrawal_days, active_betting_days) AS withdrawal_freq,
       lifetime_days,
       rounded_ratio(active_betting_days, lifetime_days) AS active_betting_days_freq
FROM spans
