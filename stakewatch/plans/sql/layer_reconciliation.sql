-- Customers whose stakes or deposits differ between the layers.
WITH silver AS (
    SELECT customer_id,
           coalesce(sum(wager_amount) FILTER (event_type = 'bet'), 0) AS wagered,
           coalesce(sum(deposit_amount) FILTER (event_type = 'deposit'), 0) AS deposited,
           count(*) FILTER (event_type = 'register') AS feature_rows
    FROM clickstream WHERE customer_id IS NOT NULL GROUP BY ALL
), sums AS (
    SELECT customer_id,
           wagered AS silver_wagered,
           total_wagered_amt AS gold_wagered,
           total_wagered_amt * feature_rows AS feature_wagered,
           deposited AS silver_deposited,
           total_deposit_amt AS gold_deposited,
           total_deposit_amt * feature_rows AS feature_deposited
    FROM silver JOIN {exact_customer_activity} USING (customer_id)
)
SELECT customer_id, CAST(COLUMNS(* EXCLUDE (customer_id)) AS DOUBLE)
FROM sums
WHERE silver_wagered != gold_wagered OR gold_wagered != feature_wagered
   OR silver_deposited != gold_deposited OR gold_deposited != feature_deposited
