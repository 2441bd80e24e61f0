-- The usable logged scores with their labels.
SELECT DISTINCT *, customer_id IN {flagged_customers} AS positive
FROM trial_scores WHERE customer_id IS NOT NULL AND score >= 0 AND score <= 1
