-- Betting per customer and date text, with money as decimals.
SELECT customer_id, date, num_bets, total_wagered, min_wager, max_wager,
       coalesce(rounded_ratio(total_wagered, wagers), 0) AS mean_wager, winnings_losses
FROM (
    SELECT customer_id, date,
           count(date_transaction_id) AS num_bets,
           count(wager_amount) AS wagers,
           coalesce(sum(wager_amount), 0) AS total_wagered,
           coalesce(min(wager_amount), 0) AS min_wager,
           coalesce(max(wager_amount), 0) AS max_wager,
           coalesce(sum(win_loss_amount), 0) AS winnings_losses
    FROM clickstream WHERE event_type = 'bet' GROUP BY ALL
)
