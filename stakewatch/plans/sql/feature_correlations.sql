-- Pearson's coefficient for each two of the features and the label.
WITH cells AS (
    UNPIVOT (SELECT * REPLACE (is_high_risk::DOUBLE AS is_high_risk) FROM {labelled_features})
    ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME name VALUE value
), names AS (
    SELECT unnest(['active_betting_days_freq', 'avg_daily_bets', 'avg_daily_wager', 'deposit_freq',
                   'total_deposit_amt', 'withdrawal_freq', 'total_withdrawal_amt',
                   'sports_pct_of_bets', 'sports_pct_of_wagers', 'win_rate', 'is_high_risk']) AS name
)
SELECT x.name AS column_a, y.name AS column_b,
       CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM names x JOIN names y ON x.name < y.name
LEFT JOIN cells a ON a.name = x.name
LEFT JOIN cells b ON b.name = y.name AND b.customer_id = a.customer_id
GROUP BY 1, 2
