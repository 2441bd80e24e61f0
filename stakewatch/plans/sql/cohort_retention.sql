-- Bettors and stakes per sign-up cohort and month since.
WITH events AS {attributed_events},
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, min(month) AS cohort_month
        FROM events WHERE event_type = 'register' GROUP BY ALL
    )
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS bettors,
       bettors / cohort_size AS retention,
       coalesce(sum(wager_amount), 0)::DOUBLE AS wagered
FROM events JOIN members USING (customer_id)
WHERE event_type = 'bet' AND month >= cohort_month
GROUP BY 1, 2, 3
