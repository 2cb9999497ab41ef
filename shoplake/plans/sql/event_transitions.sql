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
, seq AS (
  SELECT lag(event_type) OVER w AS from_type, event_type AS to_type,
         row_number() OVER w AS pos
  FROM ev WHERE user_session IS NOT NULL
  WINDOW w AS (PARTITION BY user_session
               ORDER BY event_time, event_type NULLS FIRST, product_id NULLS FIRST)
), pairs AS (
  SELECT from_type, to_type, COUNT(*) AS n FROM seq WHERE pos > 1 GROUP BY ALL
)
SELECT from_type, to_type, n,
       CAST(n AS DOUBLE) / SUM(n) OVER (PARTITION BY from_type) AS share
FROM pairs
