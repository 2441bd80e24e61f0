-- Betting per customer and date text.
SELECT customer_id, date, num_bets,
       CAST(COLUMNS(* EXCLUDE (customer_id, date, num_bets)) AS DOUBLE)
FROM {exact_daily_bets}
