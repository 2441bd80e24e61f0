-- The twenty greatest losses of each month.
WITH events AS {attributed_events},
losses AS (
    SELECT month, customer_id, -sum(win_loss_amount) AS loss,
           coalesce(sum(wager_amount), 0) AS stakes
    FROM events WHERE event_type = 'bet' GROUP BY ALL HAVING loss > 0
)
SELECT month,
       (row_number() OVER (PARTITION BY month ORDER BY loss DESC, customer_id))::INTEGER
           AS loss_rank,
       customer_id, loss::DOUBLE AS net_loss, stakes::DOUBLE AS wagered,
       EXISTS (FROM events f
               WHERE f.event_type = 'flagged_high_risk' AND f.customer_id = losses.customer_id
                 AND f.month <= losses.month) AS already_flagged
FROM losses
QUALIFY loss_rank <= 20
