-- Each account's last balance up to the end of each report month.
WITH entries AS (
    SELECT * FROM {attributed_events}
    WHERE event_type IN ('bet', 'deposit', 'withdrawal')
      AND date_transaction_id IS NOT NULL AND ending_balance IS NOT NULL
)
SELECT customer_id, report.month, ending_balance AS balance, day AS last_day
FROM entries JOIN (SELECT DISTINCT month FROM entries) report ON entries.month <= report.month
QUALIFY row_number() OVER (
    PARTITION BY customer_id, report.month
    ORDER BY day DESC, date_transaction_id DESC, ending_balance DESC) = 1
