-- Each feature's profile per label.
SELECT feature, is_high_risk, count(*) AS customers, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value,
       median(value) AS median_value, max(value) AS max_value
FROM {feature_values} GROUP BY ALL
