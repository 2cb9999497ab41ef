SELECT event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session, source_file, received_at, COUNT(*) AS copies
FROM shop_events GROUP BY ALL
