-- Versions of each customer's gender and age band.
WITH daily AS (
    SELECT customer_id, day, gender, age_band
    FROM {pooled_events} WHERE event_type = 'register'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, day ORDER BY gender NULLS LAST, age_band NULLS LAST) = 1
), changes AS (
    SELECT * FROM daily
    WINDOW w AS (PARTITION BY customer_id ORDER BY day)
    QUALIFY row_number() OVER w = 1
         OR gender IS DISTINCT FROM lag(gender) OVER w
         OR age_band IS DISTINCT FROM lag(age_band) OVER w
)
SELECT customer_id, (row_number() OVER v)::INTEGER AS version, gender, age_band,
       day AS valid_from, lead(day) OVER v AS valid_to
FROM changes
WINDOW v AS (PARTITION BY customer_id ORDER BY day)
