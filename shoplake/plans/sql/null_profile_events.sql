SELECT COUNT(*) - COUNT(event_time) AS event_time,
       COUNT(*) - COUNT(event_type) AS event_type,
       COUNT(*) - COUNT(product_id) AS product_id,
       COUNT(*) - COUNT(category_id) AS category_id,
       COUNT(*) - COUNT(category_code) AS category_code,
       COUNT(*) - COUNT(brand) AS brand,
       COUNT(*) - COUNT(price) AS price,
       COUNT(*) - COUNT(user_id) AS user_id,
       COUNT(*) - COUNT(user_session) AS user_session,
       COUNT(*) - COUNT(source_file) AS source_file,
       COUNT(*) - COUNT(received_at) AS received_at
FROM shop_events
