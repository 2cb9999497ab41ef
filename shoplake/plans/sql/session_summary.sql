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
SELECT user_session, MIN(user_id) AS user_id,
       MIN(event_time) AS start_time, MAX(event_time) AS end_time,
       CAST(trunc((epoch_us(MAX(event_time)) - epoch_us(MIN(event_time))) / 1000000) AS BIGINT) AS duration_seconds,
       COUNT(*) AS events,
       COUNT(*) FILTER (WHERE event_type = 'view') AS views,
       COUNT(*) FILTER (WHERE event_type = 'cart') AS carts,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       COUNT(DISTINCT product_id) AS distinct_products,
       COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0) AS revenue,
       COUNT(*) FILTER (WHERE event_type = 'purchase') > 0 AS purchased
FROM ev WHERE user_session IS NOT NULL GROUP BY user_session
