-- Who deposited more in a calendar month than each candidate limit.
WITH months AS (
    SELECT customer_id, month, sum(deposit_amount) AS deposited,
           customer_id IN {flagged_customers} AS flagged
    FROM {attributed_events} WHERE event_type = 'deposit'
    GROUP BY customer_id, month HAVING deposited > 0
),
judged AS (
    SELECT *, deposited > monthly_limit AS is_over
    FROM (SELECT *, unnest([100, 250, 500, 1000, 2500]) AS monthly_limit FROM months)
)
SELECT monthly_limit,
       count(DISTINCT customer_id) FILTER (is_over) AS customers_over,
       count(*) FILTER (is_over) AS months_over,
       coalesce(sum(deposited - monthly_limit) FILTER (is_over), 0)::DOUBLE AS excess_deposits,
       count(DISTINCT customer_id) FILTER (is_over AND flagged)
           / nullif(count(DISTINCT customer_id) FILTER (flagged), 0) AS flagged_reach,
       count(DISTINCT customer_id) FILTER (is_over AND NOT flagged)
           / nullif(count(DISTINCT customer_id) FILTER (NOT flagged), 0) AS unflagged_reach
FROM judged
GROUP BY monthly_limit
