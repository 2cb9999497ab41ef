WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, user_session, event_time, event_type, product_id
    ORDER BY received_at, category_id NULLS FIRST, price NULLS FIRST) AS rn
  FROM shop_events
), ev AS (
  SELECT * EXCLUDE (rn, event_type),
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         timezone('UTC', event_time) AS et
  FROM ranked WHERE rn = 1
)
, p AS (
  SELECT category_id, price,
         row_number() OVER (PARTITION BY category_id ORDER BY price) AS pos,
         COUNT(*) OVER (PARTITION BY category_id) AS n
  FROM ev WHERE event_type = 'purchase' AND price > 0
)
SELECT category_id, MAX(n) AS n,
       MIN(price) FILTER (WHERE pos = (n + 1) // 2) AS median_price,
       MIN(price) FILTER (WHERE pos = (9 * n + 9) // 10) AS p90_price,
       MIN(price) AS min_price, MAX(price) AS max_price
FROM p GROUP BY category_id
