-- Deliveries per day of receipt, by how many days late they came.
SELECT received_day,
       count(*) AS deliveries,
       count(*) FILTER (late IS NULL) AS undated,
       count(*) FILTER (late < 1) AS on_time,
       count(*) FILTER (late = 1) AS late_1d,
       count(*) FILTER (late > 1 AND late <= 7) AS late_2_to_7d,
       count(*) FILTER (late > 7 AND late <= 30) AS late_8_to_30d,
       count(*) FILTER (late > 30) AS late_over_30d
FROM (
    SELECT received_at::DATE AS received_day, received_at::DATE - day AS late
    FROM clickstream_feed LEFT JOIN {readable_dates} USING (date)
)
GROUP BY received_day
