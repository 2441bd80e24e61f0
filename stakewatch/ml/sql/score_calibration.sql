-- Scores against flag rates in ten bands.
SELECT trial_id, least(floor(score * 10), 9)::INTEGER AS band, count(*) AS scored,
       count(*) FILTER (positive) AS positives, avg(score) AS mean_score,
       positives / scored AS flag_rate, avg((score - positive::INTEGER) ** 2) AS brier
FROM {labelled_scores} GROUP BY 1, 2
