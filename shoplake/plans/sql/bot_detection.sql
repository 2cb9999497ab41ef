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
, m AS (
  SELECT user_id, date_trunc('minute', et) AS minute, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE event_type = 'purchase') AS p
  FROM ev WHERE user_id IS NOT NULL GROUP BY ALL
), u AS (
  SELECT user_id, CAST(SUM(n) AS BIGINT) AS events, CAST(SUM(p) AS BIGINT) AS purchases,
         MAX(n) AS max_per_minute FROM m GROUP BY user_id
)
SELECT user_id, events, purchases, max_per_minute,
       CASE WHEN max_per_minute >= 20 THEN 'burst' ELSE 'no_purchase' END AS reason
FROM u WHERE max_per_minute >= 20 OR (events >= 1000 AND purchases = 0)
