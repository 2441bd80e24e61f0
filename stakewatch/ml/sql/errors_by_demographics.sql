-- Each trial's confusion counts by gender and age band.
SELECT trial_id, coalesce(gender, 'unknown') AS gender, coalesce(age_band, 'unknown') AS age_band,
       count(*) FILTER (score > 0.5 AND positive) AS true_positives,
       count(*) FILTER (score > 0.5 AND NOT positive) AS false_positives,
       count(*) FILTER (score <= 0.5 AND positive) AS false_negatives,
       count(*) FILTER (score <= 0.5 AND NOT positive) AS true_negatives,
       true_positives / nullif(count(*) FILTER (positive), 0) AS recall,
       false_positives / nullif(count(*) FILTER (NOT positive), 0) AS false_positive_rate
FROM {labelled_scores} LEFT JOIN {first_registrations} USING (customer_id)
GROUP BY 1, 2, 3
