-- Lifetime activity per customer.
SELECT * REPLACE (
    avg_daily_bets::DOUBLE AS avg_daily_bets,
    total_wagered_amt::DOUBLE AS total_wagered_amt,
    avg_daily_wager::DOUBLE AS avg_daily_wager,
    total_win_loss_amount::DOUBLE AS total_win_loss_amount,
    total_deposit_amt::DOUBLE AS total_deposit_amt,
    total_withdrawal_amt::DOUBLE AS total_withdrawal_amt,
    win_rate::DOUBLE AS win_rate,
    deposit_freq::DOUBLE AS deposit_freq,
    withdrawal_freq::DOUBLE AS withdrawal_freq,
    active_betting_days_freq::DOUBLE AS active_betting_days_freq)
FROM {exact_customer_activity}
