SELECT event_time, user_id, event_type, price,
       event_type = 'purchase' AS is_purchase,
       CASE WHEN event_type = 'purchase' THEN TRUE END AS purchase_marker,
       price IS NULL AS price_missing
FROM shop_events
