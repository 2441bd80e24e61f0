-- Trailing sums, from joining each active day with the events of the thirty days up to it.
WITH events AS (FROM {attributed_events} WHERE event_type IN ('bet', 'deposit', 'withdrawal')),
recent AS (
    SELECT d.customer_id, d.day, d.day - e.day AS age,
           CASE WHEN event_type = 'bet' THEN e.day END AS bet_day,
           CASE WHEN event_type = 'bet' THEN wager_amount END AS stake,
           CASE WHEN event_type = 'bet' THEN -win_loss_amount END AS loss,
           CASE WHEN event_type = 'deposit' THEN deposit_amount END AS deposit
    FROM (SELECT DISTINCT customer_id, day FROM events) d
    JOIN events e ON e.customer_id = d.customer_id AND d.day - e.day BETWEEN 0 AND 29
)
SELECT customer_id, day,
       coalesce(sum(stake) FILTER (age < 7), 0)::DOUBLE AS wagered_7d,
       coalesce(sum(loss) FILTER (age < 7), 0)::DOUBLE AS net_loss_7d,
       coalesce(sum(deposit) FILTER (age < 7), 0)::DOUBLE AS deposited_7d,
       coalesce(sum(stake), 0)::DOUBLE AS wagered_30d,
       coalesce(sum(loss), 0)::DOUBLE AS net_loss_30d,
       coalesce(sum(deposit), 0)::DOUBLE AS deposited_30d,
       count(DISTINCT bet_day)::INTEGER AS betting_days_30d
FROM recent GROUP BY customer_id, day
