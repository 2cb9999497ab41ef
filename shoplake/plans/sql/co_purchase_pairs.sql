WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, user_session, event_time, event_type, product_id
    ORDER BY received_at) AS rn
  FROM shop_events
), ev AS (
  SELECT * EXCLUDE (rn, event_type),
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type
  FROM ranked WHERE rn = 1
), b AS (
  SELECT DISTINCT user_session, product_id FROM ev
  WHERE event_type = 'purchase' AND user_session IS NOT NULL
), per AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS n_sessions
  FROM b x JOIN b y ON x.user_session = y.user_session AND x.product_id < y.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, n_sessions,
       CAST(n_sessions AS DOUBLE) * (SELECT COUNT(DISTINCT user_session) FROM b)
         / (pa.n * pb.n) AS lift
FROM pairs JOIN per pa ON pa.product_id = product_a JOIN per pb ON pb.product_id = product_b
