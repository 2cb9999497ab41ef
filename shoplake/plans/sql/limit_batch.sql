SELECT row_number() OVER (ORDER BY received_at NULLS FIRST, event_time NULLS FIRST,
         user_id NULLS FIRST, product_id NULLS FIRST, event_type NULLS FIRST, price NULLS FIRST,
         user_session NULLS FIRST, category_id NULLS FIRST, category_code NULLS FIRST,
         brand NULLS FIRST) AS position,
       event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session, received_at
FROM shop_events
ORDER BY position
LIMIT 500
