-- Each search's best trial as a model version.
WITH winners AS (
    SELECT * FROM tuning_trials JOIN {trial_average_precision} USING (trial_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY search_id ORDER BY round(avg_precision, 9) DESC, trial_id) = 1
)
SELECT search_id, trial_id, avg_precision, max_depth, learning_rate, trunc(gamma) AS gamma,
       trunc(reg_alpha) AS reg_alpha, trunc(reg_lambda) AS reg_lambda, min_child_weight,
       n_estimators, (row_number() OVER (ORDER BY started_at, search_id))::INTEGER AS version,
       CASE WHEN version = count(*) OVER () THEN 'Production' ELSE 'Archived' END AS stage
FROM winners
