-- Moves between games within a day, by label.
WITH steps AS (
    SELECT customer_id, (customer_id IN {flagged_customers})::INTEGER AS is_high_risk,
           game_type AS from_game,
           lead(game_type) OVER (
               PARTITION BY customer_id, day ORDER BY date_transaction_id, game_type) AS to_game
    FROM (
        SELECT DISTINCT customer_id, day, date_transaction_id, game_type
        FROM {attributed_events}
        WHERE event_type = 'bet' AND date_transaction_id IS NOT NULL AND game_type IS NOT NULL
    )
)
SELECT is_high_risk, from_game, to_game, count(*) AS moves,
       count(DISTINCT customer_id) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY is_high_risk, from_game) AS share
FROM steps WHERE to_game IS NOT NULL GROUP BY 1, 2, 3
