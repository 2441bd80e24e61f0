-- Each flag with its customer's bets of the next 24 hours.
SELECT f.delivery_id AS flag_delivery_id, b.delivery_id AS bet_delivery_id, f.customer_id,
       f.received_at AS flagged_at, b.received_at AS bet_at, b.game_type, b.wager_amount
FROM clickstream_feed f
JOIN clickstream_feed b
  ON b.customer_id = f.customer_id
 AND b.received_at > f.received_at AND b.received_at <= f.received_at + INTERVAL 24 HOUR
WHERE f.event_type = 'flagged_high_risk' AND b.event_type = 'bet'
