-- The distinct bets that have a position, a stake and a result.
SELECT DISTINCT customer_id, day, date_transaction_id, wager_amount, win_loss_amount
FROM {attributed_events}
WHERE event_type = 'bet' AND date_transaction_id IS NOT NULL
  AND wager_amount IS NOT NULL AND win_loss_amount IS NOT NULL
