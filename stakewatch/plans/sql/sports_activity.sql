-- Sports betting per customer.
SELECT *, rounded_ratio(sports_wins, sports_num_bets)::DOUBLE AS sports_win_rate
FROM (
    SELECT customer_id,
           count(wager_amount) AS sports_num_bets,
           sum(wager_amount)::DOUBLE AS sports_total_wagered,
           sum(win_loss_amount)::DOUBLE AS sports_total_win_loss_amt,
           count(*) FILTER (win_loss = 'win') AS sports_wins
    FROM clickstream WHERE event_type = 'bet' AND game_type = 'sports betting' GROUP BY ALL
)
