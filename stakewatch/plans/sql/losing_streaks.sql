-- Each customer's longest run of lost bets.
WITH numbered AS (
    SELECT *, count(*) FILTER (win_loss_amount >= 0) OVER (
               PARTITION BY customer_id
               ORDER BY day, date_transaction_id, wager_amount, win_loss_amount) AS run
    FROM {settled_bets}
)
SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS streaks, count(*) AS longest,
       min(day) AS first_day, max(day) AS last_day, (-sum(win_loss_amount))::DOUBLE AS amount_lost
FROM numbered WHERE win_loss_amount < 0
GROUP BY customer_id, run
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, run) = 1
