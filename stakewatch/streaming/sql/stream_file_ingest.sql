-- What each raw file contributes to bronze.
SELECT file_name, count(*) AS row_count,
       count(*) FILTER (
           event_type IN ('bet', 'deposit', 'withdrawal', 'register', 'flagged_high_risk')
       ) AS silver_rows,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(wager_amount), 0)::DOUBLE AS wagered
FROM {parsed_lines} GROUP BY file_name
