-- Each bettor's exact net loss.
SELECT customer_id, coalesce(-sum(win_loss_amount), 0) AS loss
FROM clickstream WHERE event_type = 'bet' AND customer_id IS NOT NULL GROUP BY ALL
