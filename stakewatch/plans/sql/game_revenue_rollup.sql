-- Revenue by month and game, by month, by game, and in all.
WITH bets AS (FROM {dated_events} WHERE event_type = 'bet'),
levels AS (
    SELECT 'month_game' AS level, * FROM bets
    UNION ALL SELECT 'month', * REPLACE (NULL AS game_type) FROM bets
    UNION ALL SELECT 'game', * REPLACE (NULL AS month) FROM bets
    UNION ALL SELECT 'total', * REPLACE (NULL AS month, NULL AS game_type) FROM bets
)
SELECT level, month, game_type, count(*) AS bets, count(DISTINCT customer_id) AS players,
       coalesce(sum(wager_amount), 0)::DOUBLE AS wagered,
       coalesce(-sum(win_loss_amount), 0)::DOUBLE AS gross_revenue,
       gross_revenue / nullif(wagered, 0) AS margin
FROM levels GROUP BY level, month, game_type
