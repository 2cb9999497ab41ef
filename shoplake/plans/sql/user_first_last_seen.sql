SELECT user_id, MIN(event_time) AS first_seen, MAX(event_time) AS last_seen,
       COUNT(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS active_days,
       COALESCE(bool_or(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) = 'purchase'), FALSE) AS ever_purchased
FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
