WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, user_session, event_time, event_type, product_id
    ORDER BY received_at, category_id NULLS FIRST, category_code NULLS FIRST,
             brand NULLS FIRST, price NULLS FIRST, source_file NULLS FIRST) AS rn
  FROM shop_events
), ev AS (
  SELECT * EXCLUDE (rn, event_type),
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         timezone('UTC', event_time) AS et
  FROM ranked WHERE rn = 1
)
SELECT user_id, COUNT(*) AS total_events,
       COUNT(*) FILTER (WHERE event_type = 'view') AS views,
       COUNT(*) FILTER (WHERE event_type = 'cart') AS carts,
       COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS removes,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       COUNT(DISTINCT user_session) AS sessions,
       COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0) AS revenue,
       SUM(price) FILTER (WHERE event_type = 'purchase')
         / NULLIF(COUNT(price) FILTER (WHERE event_type = 'purchase'), 0) AS avg_purchase_price
FROM ev WHERE user_id IS NOT NULL GROUP BY user_id
