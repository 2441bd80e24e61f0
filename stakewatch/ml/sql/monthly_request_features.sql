-- Each request with its customer's model features, their spend in its month, and that month's label.
WITH months AS (
    SELECT customer_id, month,
           coalesce(sum(wager_amount) FILTER (event_type = 'bet'), 0) AS wagered,
           coalesce(-sum(win_loss_amount) FILTER (event_type = 'bet'), 0) AS net_loss,
           coalesce(sum(deposit_amount) FILTER (event_type = 'deposit'), 0) AS deposited,
           coalesce(sum(withdrawal_amount) FILTER (event_type = 'withdrawal'), 0) AS withdrawn,
           CAST(bool_or(event_type = 'flagged_high_risk') AS INTEGER) AS flagged
    FROM {dated_events}
    GROUP BY customer_id, month
    HAVING bool_or(event_type IN ('bet', 'deposit', 'withdrawal'))
), requests AS (
    SELECT DISTINCT request_id, customer_id, CAST(date_trunc('month', requested_at) AS DATE) AS month
    FROM score_requests
)
SELECT requests.*, customers.* EXCLUDE (customer_id, is_high_risk),
       CAST(wagered AS DOUBLE) AS wagered, CAST(net_loss AS DOUBLE) AS net_loss,
       CAST(deposited AS DOUBLE) AS deposited, CAST(withdrawn AS DOUBLE) AS withdrawn, flagged
FROM requests
LEFT JOIN {labelled_features} customers ON requests.customer_id = customers.customer_id
LEFT JOIN months ON requests.customer_id = months.customer_id AND requests.month = months.month
