-- The feature table, rebuilt in full over the merged events and compared with the old one.
WITH merged AS {bronze_upsert},
earlier AS {feature_table_publish},
later AS (WITH clickstream AS (FROM merged) FROM {feature_table_publish})
SELECT *,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM earlier) THEN 'inserted'
            WHEN customer_id IN (SELECT customer_id FROM (FROM later EXCEPT FROM earlier))
                 THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM later
