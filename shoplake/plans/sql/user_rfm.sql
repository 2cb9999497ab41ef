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
SELECT user_id, MAX(event_time) AS last_purchase,
       CAST(trunc((epoch_us((SELECT MAX(event_time) FROM ev)) - epoch_us(MAX(event_time))) / 86400000000) AS INTEGER) AS recency_days,
       COUNT(DISTINCT user_session) AS frequency,
       COALESCE(SUM(price), 0) AS monetary
FROM ev WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id
