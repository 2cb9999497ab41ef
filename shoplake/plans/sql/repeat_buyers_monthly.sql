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
, b AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', et) AS DATE) AS month FROM ev
  WHERE event_type = 'purchase' AND user_id IS NOT NULL
), f AS (SELECT user_id, MIN(month) AS first_month FROM b GROUP BY user_id)
SELECT month, COUNT(*) AS buyers,
       COUNT(*) FILTER (WHERE month = first_month) AS new_buyers,
       COUNT(*) FILTER (WHERE month > first_month) AS repeat_buyers,
       CAST(COUNT(*) FILTER (WHERE month > first_month) AS DOUBLE) / COUNT(*) AS repeat_share
FROM b JOIN f USING (user_id) GROUP BY month
