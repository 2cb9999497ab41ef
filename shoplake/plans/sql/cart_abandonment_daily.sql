WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, user_session, event_time, event_type, product_id
    ORDER BY received_at) AS rn
  FROM shop_events
), ev AS (
  SELECT * EXCLUDE (rn, event_type),
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         timezone('UTC', event_time) AS et
  FROM ranked WHERE rn = 1
)
, per AS (
  SELECT user_session, MIN(et) AS first_time,
         COUNT(*) FILTER (WHERE event_type = 'cart') AS carts,
         COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM ev WHERE user_session IS NOT NULL GROUP BY user_session
)
SELECT CAST(first_time AS DATE) AS session_date, COUNT(*) AS carting_sessions,
       COUNT(*) FILTER (WHERE purchases = 0) AS abandoned_sessions,
       CAST(COUNT(*) FILTER (WHERE purchases = 0) AS DOUBLE) / COUNT(*) AS abandonment_rate
FROM per WHERE carts > 0 GROUP BY 1
