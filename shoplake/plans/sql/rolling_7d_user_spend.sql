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
, d AS (
  SELECT user_id, CAST(et AS DATE) AS purchase_date, COALESCE(SUM(price), 0) AS day_revenue
  FROM ev WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, purchase_date, day_revenue,
       SUM(day_revenue) OVER (PARTITION BY user_id ORDER BY purchase_date
                              RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS revenue_7d
FROM d
