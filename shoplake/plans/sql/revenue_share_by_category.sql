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
, per AS (
  SELECT category_id, COALESCE(SUM(price), 0) AS revenue, COUNT(*) AS purchases
  FROM ev WHERE event_type = 'purchase' GROUP BY category_id
)
SELECT category_id, revenue, purchases,
       revenue / NULLIF((SELECT SUM(revenue) FROM per), 0) AS share
FROM per
