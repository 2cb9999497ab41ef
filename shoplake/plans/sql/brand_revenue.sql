WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, user_session, event_time, event_type, product_id
    ORDER BY received_at, brand NULLS FIRST, price NULLS FIRST) AS rn
  FROM shop_events
), ev AS (
  SELECT * EXCLUDE (rn, event_type),
         replace(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')), '-', '_') AS event_type,
         timezone('UTC', event_time) AS et
  FROM ranked WHERE rn = 1
)
, keyed AS (
  SELECT *, NULLIF(lower(regexp_replace(regexp_replace(nfc_normalize(brand), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS brand_key
  FROM ev WHERE brand IS NOT NULL
)
SELECT brand_key AS brand,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0) AS revenue
FROM keyed WHERE brand_key IS NOT NULL GROUP BY brand_key
