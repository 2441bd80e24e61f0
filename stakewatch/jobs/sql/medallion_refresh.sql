-- Control totals of the seven tables built from the raw lines.
WITH bronze AS {bronze_ingest},
stored AS (
    WITH clickstream AS (FROM bronze)
    SELECT 'bronze_clickstream' AS table_name, * FROM clickstream
    UNION ALL BY NAME SELECT 'silver_bets' AS table_name, * FROM {silver_bets}
    UNION ALL BY NAME SELECT 'silver_deposits' AS table_name, * FROM {silver_deposits}
    UNION ALL BY NAME
    SELECT 'silver_flagged_high_risk' AS table_name, * FROM {silver_flagged_high_risk}
    UNION ALL BY NAME SELECT 'silver_registrations' AS table_name, * FROM {silver_registrations}
    UNION ALL BY NAME SELECT 'silver_withdrawals' AS table_name, * FROM {silver_withdrawals}
    UNION ALL BY NAME
    SELECT 'gold_daily_activity' AS table_name, customer_id, total_wagered AS wager_amount,
           total_deposit_amt AS deposit_amount, total_withdrawal_amt AS withdrawal_amount
    FROM {exact_daily_activity}
)
SELECT names.table_name, count(stored.table_name) AS row_count,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(wager_amount), 0)::DOUBLE AS wagered,
       coalesce(sum(deposit_amount), 0)::DOUBLE AS deposited,
       coalesce(sum(withdrawal_amount), 0)::DOUBLE AS withdrawn
FROM unnest(['bronze_clickstream', 'silver_bets', 'silver_deposits', 'silver_flagged_high_risk',
             'silver_registrations', 'silver_withdrawals', 'gold_daily_activity']) names(table_name)
LEFT JOIN stored ON stored.table_name = names.table_name
GROUP BY 1
