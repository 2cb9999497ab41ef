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
  SELECT user_session, COUNT(*) AS n, COUNT(*) FILTER (WHERE event_type = 'purchase') AS p
  FROM ev WHERE user_session IS NOT NULL GROUP BY user_session
)
SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 20 THEN '6-20'
            WHEN n <= 100 THEN '21-100' ELSE '101+' END AS bucket,
       COUNT(*) AS sessions, COUNT(*) FILTER (WHERE p > 0) AS purchasing_sessions,
       CAST(SUM(n) AS BIGINT) AS events
FROM per GROUP BY 1
