WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, user_session, event_time, event_type, product_id
    ORDER BY received_at, category_id NULLS FIRST) AS rn
  FROM shop_events
), ev AS (
  SELECT * EXCLUDE (rn, event_type),
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         timezone('UTC', event_time) AS et
  FROM ranked WHERE rn = 1
)
SELECT category_id,
       COUNT(DISTINCT user_session) FILTER (WHERE event_type = 'view') AS viewed,
       COUNT(DISTINCT user_session) FILTER (WHERE event_type = 'cart') AS carted,
       COUNT(DISTINCT user_session) FILTER (WHERE event_type = 'purchase') AS purchased,
       CAST(COUNT(DISTINCT user_session) FILTER (WHERE event_type = 'cart') AS DOUBLE)
         / NULLIF(COUNT(DISTINCT user_session) FILTER (WHERE event_type = 'view'), 0) AS cart_rate,
       CAST(COUNT(DISTINCT user_session) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
         / NULLIF(COUNT(DISTINCT user_session) FILTER (WHERE event_type = 'cart'), 0) AS purchase_rate
FROM ev WHERE user_session IS NOT NULL GROUP BY category_id
