-- Days with over three times the median stake of the ninety days before.
WITH days AS (
    SELECT customer_id, day, sum(wager_amount) AS stakes
    FROM {attributed_events} WHERE event_type = 'bet' AND wager_amount IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT d.customer_id, d.day, d.stakes, count(*) AS n,
           list(b.stakes ORDER BY b.stakes) AS sorted
    FROM days d JOIN days b ON b.customer_id = d.customer_id AND d.day - b.day BETWEEN 1 AND 90
    GROUP BY ALL
), doubled AS (SELECT *, sorted[(n + 1) // 2] + sorted[n // 2 + 1] AS two_medians FROM compared)
SELECT customer_id, day, stakes::DOUBLE AS wagered, n::INTEGER AS baseline_days,
       two_medians::DOUBLE / 2 AS baseline_median, wagered / baseline_median AS ratio
FROM doubled WHERE n >= 5 AND two_medians > 0 AND 2 * stakes > 3 * two_medians
