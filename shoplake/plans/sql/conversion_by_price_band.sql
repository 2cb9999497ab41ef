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
SELECT band,
       COUNT(*) FILTER (WHERE event_type = 'view') AS views,
       COUNT(*) FILTER (WHERE event_type = 'cart') AS carts,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(COUNT(*) FILTER (WHERE event_type = 'cart') AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE event_type = 'view'), 0) AS cart_rate,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE event_type = 'view'), 0) AS purchase_rate
FROM (SELECT *, CASE WHEN price < 10 THEN 'under_10' WHEN price < 50 THEN '10_50'
                     WHEN price < 200 THEN '50_200' ELSE '200_plus' END AS band
      FROM ev WHERE price > 0)
GROUP BY band
