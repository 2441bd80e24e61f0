-- Every readable date text of the history and the feed, with its calendar day.
WITH texts AS (SELECT date FROM clickstream UNION SELECT date FROM clickstream_feed)
SELECT * FROM {days_of_texts}
