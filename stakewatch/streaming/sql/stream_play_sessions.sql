-- Bets grouped into sessions, which end after more than thirty idle minutes.
WITH marked AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY customer_id ORDER BY received_at)
                  > INTERVAL 30 MINUTE AS opens
    FROM clickstream_feed WHERE event_type = 'bet' AND customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY received_at) AS n
    FROM marked
)
SELECT customer_id, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS bets, coalesce(sum(wager_amount), 0)::DOUBLE AS wagered,
       coalesce(-sum(win_loss_amount), 0)::DOUBLE AS net_loss
FROM numbered GROUP BY customer_id, n
