-- Raised stakes after losses and after other results.
WITH pairs AS (
    SELECT customer_id, win_loss_amount < 0 AS lost,
           lead(wager_amount) OVER (
               PARTITION BY customer_id, day
               ORDER BY date_transaction_id, wager_amount, win_loss_amount
           ) > wager_amount AS raised
    FROM {settled_bets}
)
SELECT customer_id,
       count(*) FILTER (lost) AS after_loss,
       count(*) FILTER (lost AND raised) AS raised_after_loss,
       count(*) FILTER (NOT lost) AS after_other,
       count(*) FILTER (NOT lost AND raised) AS raised_after_other,
       raised_after_loss / nullif(after_loss, 0) AS chase_rate,
       raised_after_other / nullif(after_other, 0) AS base_rate
FROM pairs WHERE raised IS NOT NULL GROUP BY customer_id
