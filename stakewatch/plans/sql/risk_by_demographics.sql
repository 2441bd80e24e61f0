-- Flags and losses by gender and age band.
SELECT coalesce(gender, 'unknown') AS gender, coalesce(age_band, 'unknown') AS age_band,
       count(*) AS customers,
       count(*) FILTER (customer_id IN {flagged_customers}) AS flagged,
       count(*) FILTER (customer_id IN {flagged_customers}) / count(*) AS flag_rate,
       avg(coalesce(loss, 0)) AS mean_net_loss,
       median(coalesce(loss, 0)::DOUBLE) AS median_net_loss
FROM {first_registrations} LEFT JOIN {customer_losses} USING (customer_id)
GROUP BY 1, 2
