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
, g AS (
  SELECT user_id, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
              THEN 1 ELSE 0 END AS is_start
  FROM ev WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), n AS (
  SELECT user_id, event_time,
         SUM(is_start) OVER (PARTITION BY user_id ORDER BY event_time, is_start DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM g
)
SELECT user_id, CAST(session_no AS BIGINT) AS session_no, MIN(event_time) AS start_time,
       MAX(event_time) AS end_time, COUNT(*) AS events
FROM n GROUP BY user_id, session_no
