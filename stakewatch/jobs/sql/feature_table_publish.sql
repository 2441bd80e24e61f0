-- The features of each customer's first registration.
SELECT DISTINCT f.*
FROM {customer_features} f
JOIN {first_registrations} r
  ON f.customer_id = r.customer_id
 AND f.gender IS NOT DISTINCT FROM r.gender AND f.age_band IS NOT DISTINCT FROM r.age_band
