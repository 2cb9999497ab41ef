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
, r AS (
  SELECT user_id, COALESCE(SUM(price), 0) AS revenue FROM ev
  WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id
), k AS (SELECT *, CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM r)
SELECT user_id, revenue, rank FROM k WHERE rank <= 100
