-- The highest threshold of each trial that meets each recall target.
SELECT trial_id, target_recall_pct, threshold, true_positives + false_positives AS contacts,
       precision, recall
FROM {precision_recall_curve}
JOIN unnest([50, 80, 95]) targets(target_recall_pct) ON recall >= target_recall_pct / 100
QUALIFY row_number() OVER (PARTITION BY trial_id, target_recall_pct ORDER BY threshold DESC) = 1
