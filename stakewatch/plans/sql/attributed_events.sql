-- The events that have a customer and a readable date.
SELECT * FROM {dated_events} WHERE customer_id IS NOT NULL AND day IS NOT NULL
