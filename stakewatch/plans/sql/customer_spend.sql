-- Money staked, lost, paid in and taken out per customer.
SELECT customer_id, CAST(COLUMNS(* EXCLUDE (customer_id)) AS DOUBLE)
FROM (
    SELECT customer_id,
           coalesce(sum(wager_amount) FILTER (event_type = 'bet'), 0) AS wagered,
           coalesce(-sum(win_loss_amount) FILTER (event_type = 'bet'), 0) AS net_loss,
           coalesce(sum(deposit_amount) FILTER (event_type = 'deposit'), 0) AS deposited,
           coalesce(sum(withdrawal_amount) FILTER (event_type = 'withdrawal'), 0) AS withdrawn,
           deposited - withdrawn AS net_deposited
    FROM clickstream
    WHERE event_type IN ('bet', 'deposit', 'withdrawal') AND customer_id IS NOT NULL
    GROUP BY customer_id
)
