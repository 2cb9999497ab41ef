WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, user_session, event_time, event_type, product_id
    ORDER BY received_at, price NULLS FIRST) AS rn
  FROM shop_events
), ev AS (
  SELECT * EXCLUDE (rn, event_type),
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         timezone('UTC', event_time) AS et
  FROM ranked WHERE rn = 1
)
, p AS (
  SELECT product_id, price,
         row_number() OVER (PARTITION BY product_id ORDER BY price) AS pos,
         COUNT(*) OVER (PARTITION BY product_id) AS n
  FROM ev WHERE price > 0
), usual AS (
  SELECT product_id, MIN(price) FILTER (WHERE pos = (n + 1) // 2) AS usual_price
  FROM p GROUP BY product_id
)
SELECT e.user_id, e.user_session, e.event_time, e.product_id, e.price, u.usual_price
FROM ev e LEFT JOIN usual u USING (product_id)
WHERE e.event_type = 'purchase' AND e.price IS NOT NULL
  AND (e.price <= 0 OR e.price < 0.5 * u.usual_price OR e.price > 2.0 * u.usual_price)
