-- The Kaplan-Meier estimate of staying unflagged.
WITH events AS {attributed_events},
customers AS (
    SELECT min(day) FILTER (event_type = 'register') AS started,
           min(day) FILTER (event_type = 'flagged_high_risk') AS flag_day
    FROM events GROUP BY customer_id
), durations AS (
    SELECT (coalesce(flag_day, (SELECT max(day) FROM events)) - started)::INTEGER AS duration_days,
           flag_day
    FROM customers WHERE started IS NOT NULL AND (flag_day IS NULL OR flag_day >= started)
), steps AS (
    SELECT duration_days,
           (SELECT count(*) FROM durations d WHERE d.duration_days >= durations.duration_days)
               AS at_risk,
           count(flag_day) AS flagged, count(*) - count(flag_day) AS censored
    FROM durations GROUP BY duration_days
)
SELECT *, product(1 - flagged / at_risk) OVER (ORDER BY duration_days) AS survival FROM steps
