-- Average precision as the mean, over positives, of the precision at their score.
SELECT trial_id, count(*) AS scored, count(*) FILTER (positive) AS positives,
       coalesce(avg(share) FILTER (positive), 0) AS avg_precision
FROM (
    SELECT *, avg(positive::INTEGER) OVER (PARTITION BY trial_id ORDER BY score DESC) AS share
    FROM {labelled_scores}
)
GROUP BY trial_id
