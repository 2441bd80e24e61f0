-- Precision and recall at each distinct score of each trial.
SELECT DISTINCT trial_id, score AS threshold,
       count(*) FILTER (positive) OVER above AS true_positives,
       count(*) FILTER (NOT positive) OVER above AS false_positives,
       true_positives / (true_positives + false_positives) AS precision,
       true_positives / nullif(count(*) FILTER (positive) OVER (PARTITION BY trial_id), 0) AS recall
FROM {labelled_scores}
WINDOW above AS (PARTITION BY trial_id ORDER BY score DESC)
