-- The distinct feed events that the history lacks.
SELECT * EXCLUDE (delivery_id, received_at) FROM clickstream_feed
EXCEPT
SELECT * FROM clickstream
