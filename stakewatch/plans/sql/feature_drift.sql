-- Each feature's means and Kolmogorov-Smirnov distance before and after the feed is merged.
WITH merged AS {bronze_upsert},
cells AS (
    SELECT feature, value, true AS is_old FROM {feature_values}
    UNION ALL
    SELECT feature, value, false FROM (WITH clickstream AS (FROM merged) FROM {feature_values})
    UNION ALL
    SELECT unnest(['active_betting_days_freq', 'avg_daily_bets', 'avg_daily_wager', 'deposit_freq',
                   'total_deposit_amt', 'withdrawal_freq', 'total_withdrawal_amt',
                   'sports_pct_of_bets', 'sports_pct_of_wagers', 'win_rate']), NULL, NULL
), shares AS (
    SELECT *,
           count(*) FILTER (is_old) OVER so_far
               / nullif(count(*) FILTER (is_old) OVER whole, 0) AS old_share,
           count(*) FILTER (NOT is_old) OVER so_far
               / nullif(count(*) FILTER (NOT is_old) OVER whole, 0) AS new_share
    FROM cells
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature,
       count(*) FILTER (is_old) AS baseline_rows, count(*) FILTER (NOT is_old) AS current_rows,
       avg(value) FILTER (is_old) AS baseline_mean, avg(value) FILTER (NOT is_old) AS current_mean,
       max(abs(old_share - new_share)) AS ks_distance
FROM shares GROUP BY feature
