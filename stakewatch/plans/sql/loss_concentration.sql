-- Losses by percentile band of losers.
WITH ranked AS (
    SELECT loss, customer_id IN {flagged_customers} AS is_flagged,
           (1 + 100 * (row_number() OVER (ORDER BY loss DESC, customer_id) - 1)
                // count(*) OVER ())::INTEGER AS band
    FROM {customer_losses} WHERE loss > 0
)
SELECT band, count(*) AS customers, count(*) FILTER (is_flagged) AS flagged,
       sum(loss)::DOUBLE AS net_loss, min(loss)::DOUBLE AS least_loss,
       (sum(sum(loss)) OVER (ORDER BY band))::DOUBLE / (sum(sum(loss)) OVER ())::DOUBLE
           AS cumulative_share
FROM ranked GROUP BY band
