-- Per month, the rows that merging the feed removes from and adds to the history.
WITH sides AS (
    SELECT *, 1 AS was, 0 AS now FROM clickstream
    UNION ALL
    SELECT *, 0, 1 FROM {bronze_upsert}
), counted AS (
    SELECT * EXCLUDE (was, now), sum(was) AS b, sum(now) AS a FROM sides GROUP BY ALL
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(sum(b) AS BIGINT) AS rows_before,
       CAST(sum(greatest(b - a, 0)) AS BIGINT) AS rows_removed,
       CAST(sum(greatest(a - b, 0)) AS BIGINT) AS rows_added,
       CAST(sum(a) AS BIGINT) AS rows_after,
       CAST(coalesce(sum(a * wager_amount) FILTER (event_type = 'bet'), 0) AS DOUBLE) AS wagered,
       CAST(coalesce(-sum(a * win_loss_amount) FILTER (event_type = 'bet'), 0) AS DOUBLE) AS net_loss
FROM counted LEFT JOIN {readable_dates} USING (date)
GROUP BY ALL
