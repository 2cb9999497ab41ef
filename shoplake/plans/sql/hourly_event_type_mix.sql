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
, hours AS (SELECT CAST(h AS INTEGER) AS hour FROM range(24) t(h))
SELECT hours.hour,
       COUNT(ev.et) FILTER (WHERE event_type = 'view') AS "view",
       COUNT(ev.et) FILTER (WHERE event_type = 'cart') AS cart,
       COUNT(ev.et) FILTER (WHERE event_type = 'remove_from_cart') AS remove_from_cart,
       COUNT(ev.et) FILTER (WHERE event_type = 'purchase') AS purchase,
       COUNT(ev.et) FILTER (WHERE event_type IS NULL
             OR event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase')) AS other,
       COUNT(ev.et) AS total
FROM hours LEFT JOIN ev ON hour(ev.et) = hours.hour
GROUP BY hours.hour
