-- The 35 features. missing_sports.value stands in for a customer's missing sports figures.
WITH mix AS (
    SELECT customer_id, total_num_of_bets AS bets, total_wagered_amt AS stakes,
           coalesce(sports.n, missing_sports.value) AS sports_bets,
           coalesce(sports.amount, missing_sports.value) AS sports_stakes,
           bets - sports_bets AS casino_bets,
           stakes - sports_stakes AS casino_stakes
    FROM {exact_customer_activity}
    LEFT JOIN (
        SELECT customer_id, count(wager_amount) AS n, sum(wager_amount) AS amount
        FROM clickstream WHERE event_type = 'bet' AND game_type = 'sports betting' GROUP BY ALL
    ) sports USING (customer_id)
    JOIN missing_sports ON true
), joined AS (
    SELECT r.customer_id, gender, age_band,
           activity.* EXCLUDE (customer_id),
           sports.* EXCLUDE (customer_id),
           rounded_ratio(sports_bets, bets)::DOUBLE AS sports_pct_of_bets,
           rounded_ratio(sports_stakes, stakes)::DOUBLE AS sports_pct_of_wagers,
           casino_bets AS casino_num_of_bets,
           casino_stakes::DOUBLE AS casino_total_wagered,
           rounded_ratio(casino_bets, bets)::DOUBLE AS casino_pct_of_bets,
           rounded_ratio(casino_stakes, stakes)::DOUBLE AS casino_pct_of_wagers
    FROM clickstream r
    LEFT JOIN {customer_activity} activity ON activity.customer_id = r.customer_id
    LEFT JOIN {sports_activity} sports ON sports.customer_id = r.customer_id
    LEFT JOIN mix ON mix.customer_id = r.customer_id
    WHERE event_type = 'register'
)
SELECT customer_id, gender, age_band,
       coalesce(COLUMNS('^(active_.*_days|total_.*|avg_.*)$'), 0) AS "\0",
       registration_date, last_active_date,
       coalesce(COLUMNS('^(is_high_risk|win_rate|.*_freq|lifetime_days|sports_.*|casino_.*)$'), 0)
           AS "\0"
FROM joined
