-- Play in the thirty days on either side of the first flag.
WITH events AS {attributed_events},
around AS (
    SELECT *, event_type = 'bet' AS is_bet, event_type = 'deposit' AS is_deposit,
           flag_day - day BETWEEN 1 AND 30 AS pre, day - flag_day BETWEEN 1 AND 30 AS post
    FROM events
    JOIN (
        SELECT customer_id, min(day) AS flag_day
        FROM events WHERE event_type = 'flagged_high_risk' GROUP BY ALL
    ) USING (customer_id)
)
SELECT customer_id, flag_day,
       count(*) FILTER (is_bet AND pre) AS bets_before,
       count(*) FILTER (is_bet AND post) AS bets_after,
       coalesce(sum(wager_amount) FILTER (is_bet AND pre), 0)::DOUBLE AS wagered_before,
       coalesce(sum(wager_amount) FILTER (is_bet AND post), 0)::DOUBLE AS wagered_after,
       coalesce(-sum(win_loss_amount) FILTER (is_bet AND pre), 0)::DOUBLE AS net_loss_before,
       coalesce(-sum(win_loss_amount) FILTER (is_bet AND post), 0)::DOUBLE AS net_loss_after,
       coalesce(sum(deposit_amount) FILTER (is_deposit AND pre), 0)::DOUBLE AS deposited_before,
       coalesce(sum(deposit_amount) FILTER (is_deposit AND post), 0)::DOUBLE AS deposited_after
FROM around GROUP BY customer_id, flag_day
