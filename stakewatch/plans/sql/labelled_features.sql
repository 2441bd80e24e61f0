-- Every registered customer with the model's features and the 0/1 label.
SELECT DISTINCT customer_id, active_betting_days_freq, avg_daily_bets, avg_daily_wager,
       deposit_freq, total_deposit_amt, withdrawal_freq, total_withdrawal_amt, sports_pct_of_bets,
       sports_pct_of_wagers, win_rate, (is_high_risk > 0)::INTEGER AS is_high_risk
FROM {customer_features}
WHERE customer_id IS NOT NULL
