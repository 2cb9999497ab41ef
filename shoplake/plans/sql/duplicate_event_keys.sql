SELECT user_id, user_session, event_time, event_type, product_id,
       COUNT(*) AS n_rows, COUNT(DISTINCT received_at) AS n_arrivals
FROM shop_events
GROUP BY user_id, user_session, event_time, event_type, product_id
HAVING COUNT(*) > 1
