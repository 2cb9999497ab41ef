SELECT event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, received_at, event_type NULLS FIRST,
        product_id NULLS FIRST, category_id NULLS FIRST, category_code NULLS FIRST, brand NULLS FIRST,
        price NULLS FIRST, user_session NULLS FIRST) AS rn
      FROM shop_events)
WHERE rn = 1
