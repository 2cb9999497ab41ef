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
, fp AS (
  SELECT user_id, product_id, MIN(event_time) AS first_purchase FROM ev
  WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY ALL
), fv AS (
  SELECT fp.user_id, fp.product_id, MIN(v.event_time) AS first_view
  FROM fp JOIN ev v ON v.user_id = fp.user_id AND v.product_id = fp.product_id
   AND v.event_type = 'view' AND v.event_time <= fp.first_purchase
  GROUP BY ALL
)
SELECT fp.user_id, fp.product_id, fv.first_view, fp.first_purchase,
       CAST(trunc((epoch_us(fp.first_purchase) - epoch_us(fv.first_view)) / 1000000) AS BIGINT) AS seconds_to_purchase
FROM fp LEFT JOIN fv USING (user_id, product_id)
