-- The site's figures per day.
SELECT day,
       count(DISTINCT customer_id) FILTER (event_type IN ('bet', 'deposit', 'withdrawal'))
           AS active_customers,
       count(DISTINCT customer_id) FILTER (day = signed_up) AS new_customers,
       count(DISTINCT customer_id) FILTER (event_type = 'flagged_high_risk') AS flagged_customers,
       count(*) FILTER (event_type = 'bet') AS bets,
       coalesce(sum(wager_amount) FILTER (event_type = 'bet'), 0)::DOUBLE AS wagered,
       coalesce(-sum(win_loss_amount) FILTER (event_type = 'bet'), 0)::DOUBLE AS gross_revenue,
       coalesce(sum(deposit_amount) FILTER (event_type = 'deposit'), 0)::DOUBLE AS deposited,
       coalesce(sum(withdrawal_amount) FILTER (event_type = 'withdrawal'), 0)::DOUBLE AS withdrawn
FROM (
    SELECT *,
           min(day) FILTER (event_type = 'register') OVER (PARTITION BY customer_id) AS signed_up
    FROM {dated_events}
)
WHERE day IS NOT NULL
  AND event_type IN ('bet', 'deposit', 'withdrawal', 'register', 'flagged_high_risk')
GROUP BY day
